"""Merging the many small files that frequent appends leave in a partitioned table.

The rows of a partition with several files are first written anew beside the table, in few files. Once
those are complete, the old files are moved out and the new ones in, partition by partition. A job
stopped before that has changed nothing; one stopped in between is finished by the next packing or the
next job that replaces rows of the table. Files that arrive meanwhile are left alone. Replaced files
stay in ``<table>_packing``, for storage rules or an administrator to clear.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources import files

PACKED = "packed-"
MOST_BYTES = 128 << 20


def _next(path: str) -> str:
    return f"{path.rstrip('/')}_packing/next"


def finish_packing(spark: SparkSession, path: str) -> None:
    """Put the files of a complete packing in place of the ones they were made from."""
    prepared = _next(path)
    if not files.complete(spark, f"{prepared}/replaces"):
        return
    folders: dict[str, tuple[list[str], list[str]]] = {}
    for row in spark.read.parquet(f"{prepared}/replaces").collect():
        folders.setdefault(posixpath.dirname(row.file), ([], []))[0].append(row.file)
    for file in files.data_files(spark, f"{prepared}/rows"):
        folders.setdefault(posixpath.dirname(posixpath.dirname(file)), ([], []))[1].append(file)
    for folder, (old, new) in sorted(folders.items()):
        for file in old:
            files.move(spark, f"{path}/{file}", f"{prepared}/replaced/{file}")
        for file in new:
            piece, name = file.split("/")[-2:]  # one task may name its files in several folders alike
            files.move(spark, f"{prepared}/rows/{file}", f"{path}/{folder}/{PACKED}{piece.partition('=')[2]}-{name}")
    files.move(spark, prepared, f"{posixpath.dirname(prepared)}/done-{uuid.uuid4().hex}")


def stored_files(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str],
                 fmt: str = "parquet") -> DataFrame:
    """``file`` (its path), ``bytes`` and ``rows`` of each file that holds rows, with its partition's
    values. Only file footers are read."""
    return (spark.read.format(fmt).schema(schema).load(path)
            .select(*partition_cols, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
            .groupBy(*partition_cols, "file", "bytes").agg(F.count("*").alias("rows")))


def pack_files(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str],
               most_bytes: int = MOST_BYTES, fmt: str = "parquet") -> DataFrame:
    """Rewrite each partition with several files into as few as ``most_bytes`` each allow.

    Returns a row for each partition: its values, ``rows``, ``files_before`` and ``files_after``. A
    partition with one file, or only packed ones, keeps its files.
    """
    path = path.rstrip("/")
    finish_packing(spark, path)
    partitions: dict[tuple, list] = {}
    for row in stored_files(spark, path, schema, partition_cols, fmt).collect():
        partitions.setdefault(tuple(row[c] for c in partition_cols), []).append(row)
    due = {values: held for values, held in partitions.items() if len(held) > 1
           and not all(posixpath.basename(f.file).startswith(PACKED) for f in held)}
    if due:
        _prepare(spark, path, schema, partition_cols, due, most_bytes, fmt)
        finish_packing(spark, path)
    keys = T.StructType([schema[c] for c in partition_cols])
    before = spark.createDataFrame([(*values, len(held)) for values, held in partitions.items()],
                                   T.StructType([*keys, T.StructField("files_before", T.LongType())])).alias("b")
    after = (stored_files(spark, path, schema, partition_cols, fmt).groupBy(*partition_cols)
             .agg(F.sum("rows").alias("rows"), F.count("*").alias("files_after")).alias("a"))
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in partition_cols]
    return before.join(after, same).select(*[f"a.{c}" for c in partition_cols], "rows", "files_before", "files_after")


def _prepare(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str],
             due: dict[tuple, list], most_bytes: int, fmt: str) -> None:
    """Write the rows of the ``due`` partitions anew, then what they replace."""
    old = [f.file for held in due.values() for f in held]
    pieces = spark.createDataFrame(
        [(*values, -(-sum(f.bytes for f in held) // most_bytes)) for values, held in due.items()],
        T.StructType([T.StructField(f"of_{c}", schema[c].dataType) for c in partition_cols]
                     + [T.StructField("pieces", T.LongType())]))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in partition_cols]
    rows = (_rows_of(spark, path, schema, old, fmt).join(F.broadcast(pieces), same)  # a row for each partition
            .withColumn("piece", F.pmod(F.xxhash64(*schema.fieldNames()), "pieces")))
    _write_prepared(rows.select(*schema.fieldNames(), "piece"), path, partition_cols, old, fmt)


def _rows_of(spark: SparkSession, path: str, schema: T.StructType, held: list[str], fmt: str) -> DataFrame:
    # Spark gives the paths of files URL-encoded.
    return spark.read.format(fmt).schema(schema).option("basePath", path).load([*map(unquote, held)])


def _write_prepared(rows: DataFrame, path: str, partition_cols: Sequence[str], old: list[str], fmt: str) -> None:
    """``rows``, with the ``piece`` of its partition that each belongs to, then the ``old`` files."""
    (rows.repartition(*partition_cols, "piece").write.format(fmt).mode("overwrite")
     .partitionBy(*partition_cols, "piece").save(f"{_next(path)}/rows"))
    root = urlparse(path).path + "/"
    names = [(urlparse(unquote(file)).path.removeprefix(root),) for file in old]
    rows.sparkSession.createDataFrame(names, "file string").write.mode("overwrite").parquet(f"{_next(path)}/replaces")


def drop_rows(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str],
              unwanted: Column, fmt: str = "parquet") -> None:
    """Take the rows for which ``unwanted`` holds out of a table, rewriting only the files that have any.

    As safe to stop as ``pack_files``.
    """
    path = path.rstrip("/")
    finish_packing(spark, path)
    stored = spark.read.format(fmt).schema(schema).load(path)
    held = [r.file for r in stored.where(unwanted).select(F.col("_metadata.file_path").alias("file")).distinct().collect()]
    if held:
        rest = _rows_of(spark, path, schema, held, fmt).where(~F.coalesce(unwanted, F.lit(False)))
        _write_prepared(rest.withColumn("piece", F.lit(0)), path, partition_cols, held, fmt)
        finish_packing(spark, path)


def append_once(df: DataFrame, path: str, partition_cols: Sequence[str], name: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path`` unless rows of this ``name`` have been appended before.

    The rows are written beside the table and moved in when they are complete, so an append that was
    stopped at any point and runs again adds each row once.
    """
    arrived = f"{path.rstrip('/')}_arrivals/{name}"
    if not files.complete(df.sparkSession, arrived):
        df.write.format(fmt).mode("overwrite").partitionBy(*partition_cols).save(arrived)
    for file in files.data_files(df.sparkSession, arrived):
        files.move(df.sparkSession, f"{arrived}/{file}", f"{path.rstrip('/')}/{file}")
