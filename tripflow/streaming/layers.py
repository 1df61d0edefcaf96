"""Streams that keep Bronze and Silver current as raw files arrive.

Both are stateless appends. Bronze uses a file sink, which logs every committed file beside the data;
batch reads of the folder use that log, so files of a batch that failed half-way are never read.
Silver takes each batch by its number, once, into an ordinary table, so that other jobs can rebuild
its months and merge the small files that the batches leave.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas
from tripflow.operators.bronze import tag_file_period
from tripflow.session import keep_files_open
from tripflow.sources.packing import append_once
from tripflow.streaming.sources import raw_stream, silver_stream


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()


def start_bronze_stream(spark: SparkSession, service: str, raw_folder: str, bronze_path: str,
                        checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest every new raw file of ``service`` into its Bronze table, by year and month."""
    keep_files_open(spark)  # a raw file's rows are of one month
    tagged = tag_file_period(raw_stream(spark, raw_folder, service, max_files_per_trigger))
    writer = tagged.writeStream.format("parquet").option("path", bronze_path).partitionBy(*schemas.PERIOD_COLUMNS)
    return _start(writer, checkpoint, available_now, processing_time)


def start_silver_stream(spark: SparkSession, raw_folders: dict[str, str], silver_path: str,
                        checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append cleaned trips to Silver, each in its own pickup-date partition however late."""
    keep_files_open(spark)  # few dates go to one task
    trips = silver_stream(spark, raw_folders, max_files_per_trigger)
    stream = posixpath.basename(checkpoint.rstrip("/"))

    def append(batch: DataFrame, batch_id: int) -> None:
        append_once(batch.repartition(*schemas.SILVER_PARTITIONS),  # one file for each date in a batch
                    silver_path, schemas.SILVER_PARTITIONS, f"{stream}-{batch_id}")

    return _start(trips.writeStream.foreachBatch(append), checkpoint, available_now, processing_time)
