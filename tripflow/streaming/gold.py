"""Streams that maintain the Gold tables from streaming trips.

The aggregation keeps one running state row per Gold key and, in update mode, emits the full
new values of the keys a batch changed. No watermark is set, so a trip however late still lands
in its own date and hour; the state grows with the number of keys (dates x zones x services),
not with the number of trips.

Each batch's changed keys are stored in a partition of their own under the batch's id, and readers
take the latest values of each key. A batch never touches what another one stored, so replaying it
after a failure at any point ends with the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas
from tripflow.operators.gold import GOLD_BUILDERS
from tripflow.sources import tables
from tripflow.streaming.sources import silver_stream

GOLD_KEYS = {
    "daily_revenue_by_zone": ("pickup_date", "pu_location_id", "service_type"),
    "hourly_demand_by_zone": ("pickup_date", "pickup_hour", "pu_location_id", "service_type"),
}


def _changes_schema(name: str) -> T.StructType:
    return T.StructType([*schemas.GOLD_SCHEMAS[name].fields, T.StructField("batch_id", T.LongType())])


def store_changes(changed: DataFrame, batch_id: int, path: str) -> None:
    """Store the new values of the keys that a batch changed, replacing an earlier try."""
    tables.replace_partitions(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                              path, ["batch_id"])


def read_streamed_gold(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The Gold table as of the last finished batch."""
    columns = schemas.GOLD_SCHEMAS[name].fieldNames()
    keys = GOLD_KEYS[name]
    values = F.struct(*[c for c in columns if c not in keys])
    latest = (tables.read_table(spark, path, _changes_schema(name))
              .groupBy(*keys).agg(F.max_by(values, "batch_id").alias("v")))
    return latest.select(*keys, "v.*").select(*columns)


def start_gold_stream(spark: SparkSession, name: str, raw_folders: dict[str, str], path: str,
                      checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the named Gold table current from the raw feeds' streams."""
    aggregated = GOLD_BUILDERS[name](silver_stream(spark, raw_folders, max_files_per_trigger))

    def store(batch: DataFrame, batch_id: int) -> None:
        store_changes(batch, batch_id, path)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()
