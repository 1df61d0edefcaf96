"""Raw feeds read as streams of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.feeds import CONFORMED_FEEDS, SILVER_SERVICES
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.conform import conform, union_services
from tripflow.session import use_utc
from tripflow.sources.raw import tag_with_file_name


def raw_stream(spark: SparkSession, folder: str, service: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of one service folder, read with the declared raw schema."""
    use_utc(spark)
    schema = schemas.RAW_SCHEMAS[service]
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return tag_with_file_name(reader.parquet(folder))


def silver_stream(spark: SparkSession, folders: dict[str, str],
                  max_files_per_trigger: int | None = None, keep=()) -> DataFrame:
    """Cleaned Silver trips from the three conformed feeds' streams; ``keep`` names raw
    columns that ride along."""
    feeds = (conform(raw_stream(spark, folders[s], s, max_files_per_trigger), CONFORMED_FEEDS[s],
                     keep=keep)
             for s in SILVER_SERVICES)
    return clean_trips(union_services(feeds), keep=keep)
