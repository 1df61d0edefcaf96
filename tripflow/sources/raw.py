"""Raw trip input.

Raw trips arrive as monthly Parquet files per service, named
``{service}_tripdata_{YYYY}-{MM}.parquet`` (re-sent files carry a suffix such as ``_resend``).
Every row is tagged with the name of the file it arrived in, in ``source_file``: either the files
already carry that column, or it is taken from the file's own name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import schemas
from tripflow.functions import file_month, file_year


def read_feed_table(spark: SparkSession, input_dir: str, service: str) -> DataFrame:
    """One service's raw trips from a landing folder holding ``{service}_trips.parquet``."""
    return (spark.read.schema(schemas.RAW_SCHEMAS[service])
            .parquet(f"{input_dir.rstrip('/')}/{service}_trips.parquet"))


def tag_with_file_name(df: DataFrame) -> DataFrame:
    """Fill ``source_file`` with the name of the file a row is read from where it is missing."""
    own_name = F.col("_metadata.file_name")
    if "source_file" not in df.columns:
        return df.withColumn("source_file", own_name)
    return df.withColumn("source_file", F.coalesce("source_file", own_name))


def read_raw_folder(spark: SparkSession, folder: str, schema: T.StructType,
                    file_glob: str | None = None) -> DataFrame:
    """All monthly files of one service folder, read with the declared raw schema."""
    reader = spark.read.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return tag_with_file_name(reader.parquet(folder))


def month_glob(service: str, year: int, months) -> str:
    """File-name pattern that matches exactly the chosen monthly files of a service."""
    periods = ",".join(f"{int(year):04d}-{int(m):02d}" for m in months)
    return f"{service}_tripdata_{{{periods}}}.parquet"


def read_raw_months(spark: SparkSession, folder: str, service: str, year: int, months,
                    schema: T.StructType | None = None) -> DataFrame:
    """Rows of the chosen months' files only; a month without a file is skipped.

    The selection is a file-name filter applied while listing, so other files are never opened.
    With no matching file at all the result is empty but keeps the raw columns.
    """
    schema = schema or schemas.RAW_SCHEMAS[service]
    return read_raw_folder(spark, folder, schema, month_glob(service, year, months))


def raw_file_inventory(spark: SparkSession, root: str, services) -> DataFrame:
    """One row per raw file under ``root/{service}/``: service, file name, period, row count and size.

    Files are listed by path and size, so one without rows is there with 0 of them. Counting touches
    only Parquet footers; no column data is read. A service without files has no rows.
    """
    frames = []
    for service in services:
        folder = f"{root.rstrip('/')}/{service}"
        listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
                  .select(F.element_at(F.split("path", "/"), -1).alias("listed_name"), F.col("length").alias("bytes")))
        counted = (spark.read.schema(T.StructType([])).option("pathGlobFilter", "*.parquet").parquet(folder)
                   .select(F.col("_metadata.file_name").alias("escaped_name"))
                   .groupBy("escaped_name").agg(F.count(F.lit(1)).alias("rows"))
                   # A row's file name has spaces and the like escaped, a listed path has not.
                   .select(F.url_decode(F.replace("escaped_name", F.lit("+"), F.lit("%2B"))).alias("file_name"), "rows"))
        frames.append(listed.join(counted, F.col("listed_name") == F.col("file_name"), "left")
                      .select(F.lit(service).alias("service"), F.col("listed_name").alias("file_name"),
                              F.coalesce("rows", F.lit(0)).alias("rows"), "bytes"))
    return reduce(DataFrame.unionByName, frames).select(
        "service", "file_name",
        file_year(F.col("file_name")).alias("year"),
        file_month(F.col("file_name")).alias("month"),
        "rows", "bytes")
