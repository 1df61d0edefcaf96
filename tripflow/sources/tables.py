"""Reading and writing the layer tables as partitioned Parquet.

Parquet has no transaction log, so the writers add the checks a table format would give:
the incoming columns are compared with the stored ones before anything is written, a target that
overlaps the input is refused, and tables are always read with their declared schema.

Every reader and writer takes ``fmt``, Parquet by default; a table format whose connector is on
the classpath (such as Delta) can be named instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from tripflow.sources import files
from tripflow.sources.packing import finish_packing


class SchemaMismatchError(ValueError):
    """Incoming columns differ from the stored table's columns."""


class OverlappingPathError(ValueError):
    """A write target overlaps one of the inputs of the same job."""


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """A stored table with its declared schema; partition values keep their declared types."""
    finish_replacement(spark, path)
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def stored_schema(spark: SparkSession, path: str, partition_cols: Sequence[str] = (),
                  fmt: str = "parquet") -> T.StructType | None:
    """Data columns of the table stored at ``path``, or None when nothing is stored yet."""
    finish_replacement(spark, path)
    if not files.exists(spark, path):
        return None
    try:
        schema = spark.read.format(fmt).load(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
    skip = {c.lower() for c in partition_cols}
    return T.StructType([f for f in schema.fields if f.name.lower() not in skip])


def column_differences(incoming: T.StructType, stored: T.StructType) -> list[str]:
    """Differences of names (compared case-insensitively) and types (compared exactly)."""
    mine = {f.name.lower(): f for f in incoming.fields}
    theirs = {f.name.lower(): f for f in stored.fields}
    problems = []
    for name in sorted(set(mine) - set(theirs)):
        problems.append(f"column {mine[name].name} is not in the stored table")
    for name in sorted(set(theirs) - set(mine)):
        problems.append(f"stored column {theirs[name].name} is missing from the input")
    for name in sorted(set(mine) & set(theirs)):
        if mine[name].dataType != theirs[name].dataType:
            problems.append(f"column {mine[name].name} is {mine[name].dataType.simpleString()}"
                            f" but stored as {theirs[name].dataType.simpleString()}")
    return problems


def check_columns(spark: SparkSession, df: DataFrame, path: str,
                  partition_cols: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Raise SchemaMismatchError when ``df`` does not fit the table stored at ``path``."""
    stored = stored_schema(spark, path, partition_cols, fmt)
    if stored is None:
        return
    skip = {c.lower() for c in partition_cols}
    incoming = T.StructType([f for f in df.schema.fields if f.name.lower() not in skip])
    problems = column_differences(incoming, stored)
    if problems:
        raise SchemaMismatchError(f"refusing to write into {path}: " + "; ".join(problems))


def _normalise(path: str) -> str:
    """A path with its file system; one without is on the cluster's default file system."""
    parsed = urlparse(path)
    if not parsed.scheme:
        hadoop = SparkSession.active().sparkContext._jsc.hadoopConfiguration()
        default = urlparse(hadoop.get("fs.defaultFS", "file:///"))
        parsed = default._replace(path=path)
    return f"{parsed.scheme}://{parsed.netloc}{parsed.path.rstrip('/') or '/'}"


def refuse_overlap(target: str, inputs: Iterable[str]) -> None:
    """Refuse to write where an input is read: Parquet overwrite deletes before it writes."""
    t = _normalise(target)
    for source in inputs:
        s = _normalise(source)
        if t == s or s.startswith(t + "/") or t.startswith(s + "/"):
            raise OverlappingPathError(f"target {target} overlaps input {source}")


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                       fmt: str = "parquet") -> None:
    """Replace the partitions present in ``df``; every other stored partition stays."""
    finish_packing(df.sparkSession, path)
    (df.write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .save(path))


def replace_slice(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                  partition_cols: Sequence[str], in_slice: Column, fmt: str = "parquet") -> None:
    """Replace all stored partitions for which ``in_slice`` holds by the rows of ``df`` there.

    Partitions that ``df`` no longer has are overwritten with no rows. ``in_slice`` may name
    partition columns only.
    """
    keys = list(partition_cols)
    rows = df.where(in_slice)
    stored = read_table(spark, path, schema, fmt).where(in_slice).select(*keys).distinct()
    gone = stored.join(rows.select(*keys).distinct(), on=keys, how="left_anti").collect()
    replace_partitions(balanced(rows, keys), path, keys, fmt)
    nothing = spark.createDataFrame([], schema).drop(*keys)
    for row in gone:
        folder = "/".join(f"{k}={row[k]}" for k in keys)
        nothing.write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{folder}")


def append_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                      fmt: str = "parquet") -> None:
    df.write.format(fmt).mode("append").partitionBy(*partition_cols).save(path)


def overwrite_table(df: DataFrame, path: str, partition_cols: Sequence[str] = (),
                    fmt: str = "parquet") -> None:
    """Replace the whole table, dropping partitions the new data does not have.

    The new table is written in full beside the old one, then the two trade places by renaming, so a
    write that stops half-way leaves the old table as it was. The old contents stay in ``<path>_spare``
    until the next replacement.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    finish_packing(spark, path)
    finish_replacement(spark, path)
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(f"{path}_spare")
    files.move(spark, path, f"{path}_leaving")
    files.move(spark, f"{path}_spare", path)
    files.move(spark, f"{path}_leaving", f"{path}_spare")


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Do the renames that a stopped ``overwrite_table`` left undone."""
    path = path.rstrip("/")
    if files.exists(spark, f"{path}_leaving"):
        if not files.exists(spark, path):
            files.move(spark, f"{path}_spare", path)
        files.move(spark, f"{path}_leaving", f"{path}_spare")


def balanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Shuffle rows so each output partition is written in files near the advisory size.

    A rebalance lets adaptive execution split a large partition over several tasks and merge
    small ones, so neither a hot date nor many small dates produce bad files.
    """
    return df.hint("rebalance", *partition_cols)


def export_parquet(df: DataFrame, path: str) -> None:
    """Plain unpartitioned Parquet files, replacing whatever the folder held."""
    df.write.mode("overwrite").parquet(path)
