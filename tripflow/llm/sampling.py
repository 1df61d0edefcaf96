"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.staging import staged


def fold(divisor: int) -> Column:
    """The part of 0 to ``divisor`` - 1 that a document's id falls in; null for a null id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def sample_per_label(rows: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, or all if there are fewer.

    Rows are drawn by a hash of their id, so the same input gives the same sample.
    """
    counts = staged(rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows")), "label_counts")
    luck = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    return (rows.join(counts, F.col(label) == F.col("_label"))
            .where(luck * F.col("_rows") < rows_per_label).drop("_label", "_rows"))
