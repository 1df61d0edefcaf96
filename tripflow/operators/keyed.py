"""Cleaning a keyed file: drop rows without a key, keep one whole row per key, and set aside
the rows that were dropped with their reason.

One survivor per key is chosen by an aggregate (the least row in a fixed column order, NULLs
last), so each partition reduces its keys before the shuffle: a very frequent key costs one
row per partition, never a group gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Copies of one repeated row that a task writes out at a time.
COPIES = 10_000


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key fields are all present; other fields may be NULL."""
    return df.dropna(how="any", subset=list(keys))


def _survivor_order(df: DataFrame, keys: Sequence[str]):
    """Sort key over the non-key columns: per column a NULL flag (NULLs last), then the value."""
    parts = []
    for name in df.columns:
        if name in keys:
            continue
        parts.extend([F.col(name).isNull().alias(f"{name}__null"), F.col(name).alias(name)])
    return F.struct(*parts)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole input row per distinct non-NULL key."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    least = (drop_null_keys(df, keys)
             .groupBy(*keys)
             .agg(F.min(_survivor_order(df, keys)).alias("_row")))
    return least.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def rejected_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row the key cleaning drops, with ``reason`` 'missing_key' or 'duplicate_key'.

    A key with n rows contributes n - 1 'duplicate_key' rows, so the survivors plus these rows
    equal the input as multisets. Rows are counted per distinct value before they meet the
    survivors, so exact repeats never multiply the join.
    """
    keys = list(keys)
    cols = df.columns
    # NaN is no key either; drop_null_keys drops both.
    gone = [F.col(k).isNull() | F.isnan(k) if kind in ("float", "double") else F.col(k).isNull()
            for k, kind in df.select(*keys).dtypes]
    missing = df.where(reduce(lambda a, b: a | b, gone)).withColumn("reason", F.lit("missing_key"))
    counted = drop_null_keys(df, keys).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    survivors = dedupe_by_key(df, keys).select(
        *keys, F.struct(*[c for c in cols if c not in keys]).alias("_kept"))
    others_struct = F.struct(*[c for c in cols if c not in keys])
    extra = (counted.join(survivors, on=keys, how="inner")
             .select(*cols, "_n",
                     # Null-safe: a survivor's NULL field matches the same NULL field.
                     F.when(others_struct.eqNullSafe(F.col("_kept")), F.col("_n") - 1)
                      .otherwise(F.col("_n")).alias("_extra"))
             .where(F.col("_extra") > 0))
    duplicates = (extra.select(*cols, F.explode(F.sequence(F.lit(0), F.floor((F.col("_extra") - 1) / COPIES)))
                               .alias("_chunk"), "_extra")
                  .repartition(*cols, "_chunk")
                  .select(*cols, F.explode(F.array_repeat(F.lit(1), F.least(
                      F.lit(COPIES), F.col("_extra") - F.col("_chunk") * COPIES).cast("int"))).alias("_copy"))
                  .drop("_copy")
                  .withColumn("reason", F.lit("duplicate_key")))
    return missing.select(*cols, "reason").unionByName(duplicates.select(*cols, "reason"))
