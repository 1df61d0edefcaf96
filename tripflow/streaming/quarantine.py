"""Divert trips that arrive later than an allowed lateness into a side table while streaming.

A trip is late when its pickup lies more than ``lateness`` behind the latest pickup seen in
earlier batches. A raw file covers one month, so a pickup advances that mark at most to the end of
its file's month: a stray far-future start cannot make every later trip late. The mark of every
batch is stored per batch id, and a batch only reads the marks of the batches before it, so
replaying a batch after a failure makes the same split.
On-time trips go to the Silver table; late ones to the quarantine table with how late they were.
Both are written partition-wise per batch, so a replay replaces what the failed attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas
from tripflow.functions import file_month, file_year
from tripflow.session import keep_files_open
from tripflow.sources import tables
from tripflow.streaming.sources import silver_stream

MARKS_SCHEMA = T.StructType([T.StructField("max_pickup", T.TimestampType()),
                             T.StructField("batch_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(list(schemas.SILVER_TRIPS.fields) + [
    T.StructField("source_file", T.StringType()), T.StructField("late_by_min", T.DoubleType()),
    T.StructField("batch_id", T.LongType())])
ON_TIME_SCHEMA = T.StructType(list(schemas.SILVER_TRIPS.fields)
                              + [T.StructField("batch_id", T.LongType())])


def _mark_contribution() -> "F.Column":
    """A trip's pickup, capped at the end of the month its file covers (NULL without one)."""
    name = F.col("source_file")
    start = F.make_date(file_year(name).cast("int"), file_month(name).cast("int"), F.lit(1))
    end = F.add_months(start, 1).cast("timestamp")
    return F.when(end.isNotNull(), F.least(F.col("pickup_datetime"), end))


def split_late(trips: DataFrame, high_water, lateness_minutes: float) -> DataFrame:
    """Add ``late_by_min``: minutes the pickup lies beyond the allowed lateness, NULL if on time."""
    behind = (F.unix_micros(F.lit(high_water).cast("timestamp"))
              - F.unix_micros(F.col("pickup_datetime"))) / 60e6
    late = F.lit(high_water).isNotNull() & (behind > lateness_minutes)
    return trips.withColumn("late_by_min", F.when(late, behind - lateness_minutes))


def start_quarantine_stream(spark: SparkSession, raw_folders: dict[str, str], silver_path: str,
                            quarantine_path: str, checkpoint: str, lateness_minutes: float,
                            max_files_per_trigger: int | None = 1) -> StreamingQuery:
    keep_files_open(spark)  # a batch's rows go to one partition
    marks_path = checkpoint.rstrip("/") + "_marks"
    for path, schema in ((marks_path, MARKS_SCHEMA), (silver_path, ON_TIME_SCHEMA),
                         (quarantine_path, QUARANTINE_SCHEMA)):
        if tables.stored_schema(spark, path, ("batch_id",)) is None:
            tables.overwrite_table(spark.createDataFrame([], schema), path, ("batch_id",))

    def route(batch: DataFrame, batch_id: int) -> None:
        earlier = tables.read_table(spark, marks_path, MARKS_SCHEMA).where(
            F.col("batch_id") < batch_id)
        high_water = earlier.agg(F.max("max_pickup")).first()[0]
        tagged = split_late(batch, high_water, lateness_minutes).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")).cache()
        tables.replace_partitions(tagged.where(F.col("late_by_min").isNotNull())
                                  .select(*QUARANTINE_SCHEMA.fieldNames()),
                                  quarantine_path, ("batch_id",))
        tables.replace_partitions(tagged.where(F.col("late_by_min").isNull()).drop("source_file")
                                  .select(*ON_TIME_SCHEMA.fieldNames()),
                                  silver_path, ("batch_id",))
        mark = tagged.agg(F.max(_mark_contribution()).alias("max_pickup")).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint"))
        tables.replace_partitions(mark, marks_path, ("batch_id",))
        tagged.unpersist()

    return (silver_stream(spark, raw_folders, max_files_per_trigger, keep=("source_file",))
            .writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
