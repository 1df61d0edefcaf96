"""Cutting a corpus into contiguous shards of nearly equal size.

Documents are put in the order of their ids. Each partition of that order adds up its bytes, running
sums over these few totals say how many bytes lie before each partition, and running sums within a
partition say how many lie before each document. A shard is what falls between two equally spaced
marks, so it misses its share by one document at most, however sizes are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.staging import staged

#: A document takes its UTF-8 bytes and one more for the line end that parts it from the next.
SEPARATOR_BYTES = 1
#: Row numbers by ``monotonically_increasing_id`` hold the partition above this bit.
_PARTITION_BIT = 33


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _size() -> Column:
    return (F.octet_length(_text()) + SEPARATOR_BYTES).cast("long")


def _in_order(rows: DataFrame) -> DataFrame:
    """``rows`` by ``doc_id``, numbered upwards in ``row``. Rows that share an id go by their text's
    checksum, then by where they were read, so even copies of one row spread over partitions."""
    keys = ("doc_id", "text_crc32", "read_at")
    return (rows.withColumn("read_at", F.monotonically_increasing_id()).repartitionByRange(*keys)
            .sortWithinPartitions(*keys).drop("read_at").withColumn("row", F.monotonically_increasing_id()))


def cut_evenly(rows: DataFrame, shards: int) -> DataFrame:
    """``shard`` and ``slot`` of each ``row``, from its ``size``; other columns stay.

    ``slot`` counts the rows of a shard from 0 without gaps, in order.
    """
    parts = rows.withColumn("part", F.shiftright("row", _PARTITION_BIT))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    everything = Window.partitionBy()
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        "part", F.sum("bytes").over(everything).alias("all_bytes"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy("part").orderBy("row")
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within)) - F.col("size")
    placed = staged(parts.join(totals, "part").select(
        *rows.columns, (F.col("rows_before") + F.row_number().over(within)).alias("place"),
        F.floor(middle / (2 * F.col("all_bytes")) * shards).cast("int").alias("shard")), "placed")
    starts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(starts, "shard").select(
        *rows.columns, "shard", (F.col("place") - F.col("first_place")).alias("slot"))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` of each row of ``docs``.

    Reads ``doc_id`` and ``text``. A null text takes the one byte of its line end, a null ``doc_id``
    comes first. Ids of a shard are all above those of the shard before. Repeated rows count each.
    With few or very long documents a shard may stay empty. An empty table gives an empty one. Only
    ids, sizes and checksums are shuffled, no texts.
    """
    return cut_evenly(staged(_in_order(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), _size().alias("size"),
        F.crc32(_text()).alias("text_crc32"))), "sizes"), shards).drop("row")


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Store ``docs`` as Parquet under ``path``, a folder ``shard=N`` for each shard, all columns kept.

    The rows are sorted once by id, so each task writes neighbouring shards only. If ``docs`` has a
    column ``shard`` of its own, the folders are named ``shard_``, and so on.
    """
    stored = staged(_in_order(docs.select(
        F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
        _size().alias("size"), F.crc32(_text()).alias("text_crc32"))), "ordered")
    cut = cut_evenly(stored.select("row", "size"), shards).groupBy("shard").agg(F.min("row").alias("first"))
    starts = sorted((r.first, r.shard) for r in cut.collect()) or [(0, 0)]  # a row for each shard
    firsts, numbers = (F.array(*map(F.lit, column)) for column in zip(*starts))
    place = F.element_at(numbers, F.size(F.filter(firsts, lambda first: first <= F.col("row"))))
    taken, folder = {c.lower() for c in docs.columns}, "shard"
    while folder in taken:
        folder += "_"
    stored.select("document.*", place.alias(folder)).write.partitionBy(folder).parquet(path)


def shard_documents(spark, sf_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of nearly equal bytes."""
    cut = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
