"""Tables whose columns change over time: wider whole numbers and added columns.

Stored files are never rewritten for a new layout. The table's current layout is recorded beside it,
and readers apply it to every file: narrower whole numbers are widened and missing columns are NULL.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources import files, tables
from tripflow.sources.tables import SchemaMismatchError

WHOLE_NUMBERS = (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType())


def merge_layouts(stored: T.StructType, incoming: T.StructType) -> T.StructType:
    """The narrowest layout that holds both, or SchemaMismatchError if values could change.

    Names are compared without regard to case. The layout with more columns gives the order.
    """
    first, second = (incoming, stored) if len(incoming) > len(stored) else (stored, incoming)
    others = {f.name.lower(): f for f in second}
    fields = []
    for field in first:
        kind, other = field.dataType, others.pop(field.name.lower(), field).dataType
        if kind != other:
            if kind not in WHOLE_NUMBERS or other not in WHOLE_NUMBERS:
                raise SchemaMismatchError(f"column {field.name} cannot be both "
                                          f"{kind.simpleString()} and {other.simpleString()}")
            kind = max(kind, other, key=WHOLE_NUMBERS.index)
        fields.append(T.StructField(field.name, kind))
    return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in others.values()])


def _record(path: str) -> str:
    return f"{path.rstrip('/')}_layout"


def recorded_layout(spark: SparkSession, path: str) -> T.StructType | None:
    """The layout last recorded for the table at ``path``; None if it never changed."""
    if not files.exists(spark, _record(path)):
        return None
    latest = spark.read.schema("version int, layout string").parquet(_record(path)).agg(
        F.max_by("layout", "version")).first()[0]
    return latest and T.StructType.fromJson(json.loads(latest))


def record_layout(spark: SparkSession, path: str, layout: T.StructType) -> None:
    """Versions are only added, so a stopped job leaves the table readable."""
    known = files.exists(spark, _record(path)) and spark.read.schema("version int").parquet(_record(path)).agg(
        F.max("version")).first()[0]
    spark.createDataFrame([((known or 0) + 1, layout.json())], "version int, layout string").write.mode(
        "append").parquet(_record(path))


def layout_with(spark: SparkSession, path: str, current: T.StructType | None, incoming: T.StructType,
                allow_change: bool) -> T.StructType:
    """The layout that a table of the layout ``current`` needs to take ``incoming`` rows as well.

    One that differs from the current one needs ``allow_change``.
    """
    needed = merge_layouts(current or incoming, incoming)
    if current is not None and needed.simpleString() != current.simpleString() and not allow_change:
        raise SchemaMismatchError(f"{path} would change from {current.simpleString()} to {needed.simpleString()}")
    return needed


def follow_rows(spark: SparkSession, path: str, rows: DataFrame, declared: T.StructType) -> T.StructType:
    """The layout that a derived table has once it holds ``rows``, recorded if it is a new one."""
    current = recorded_layout(spark, path) or declared
    needed = merge_layouts(current, rows.schema)
    if needed.simpleString() != current.simpleString():
        record_layout(spark, path, needed)
    return needed


def read_table(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A stored table in its recorded layout, or in the ``declared`` one if it never changed."""
    return tables.read_table(spark, path, recorded_layout(spark, path) or declared, fmt)


def aligned(rows: DataFrame, layout: T.StructType) -> DataFrame:
    """``rows`` with the columns of ``layout``; those they lack are NULL."""
    present = {c.lower() for c in rows.columns}
    return rows.select(*[(F.col(f.name) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in layout])


def folder_layout(spark: SparkSession, folder: str, declared: T.StructType) -> T.StructType:
    """The layout that holds the ``declared`` columns and all Parquet files below ``folder``, from one
    look at each file's footer."""
    schemas = (spark.read.parquet(f"{folder.rstrip('/')}/{file}").schema for file in files.data_files(spark, folder))
    return reduce(merge_layouts, schemas, declared)
