"""Small raw feeds built row by row for tests; every trip they hold is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas


def ts(text: str | None):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def raw_frame(spark: SparkSession, service: str, rows: list[dict]) -> DataFrame:
    """A raw feed with the declared schema; columns a row does not name are NULL."""
    schema = schemas.RAW_SCHEMAS[service]
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
