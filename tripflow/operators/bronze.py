"""Bronze tagging: raw rows unchanged plus the year and month named by their source file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import file_month, file_year


def tag_file_period(df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Add ``year`` and ``month`` text taken from the file name alone, never from trip times.

    A name that does not end in ``_YYYY-MM.parquet`` gives NULL for both; the row is kept.
    """
    name = F.col(file_column)
    return df.select("*", file_year(name).alias("year"), file_month(name).alias("month"))
