"""Finding documents with identical texts while moving few of them.

Blocks of documents exchange Golomb-coded fingerprints to learn which ones occur more than once.
Only the texts behind those suspects are shuffled and compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.exchange import (MESSAGE_SCHEMA, distinct, flags, messages, owner_bits_for,
                                   repeated_elsewhere)
from tripflow.llm.staging import staged

BLOCK_ROWS_LOG2 = 20


def _text():
    return F.coalesce(F.col("text"), F.lit(""))


def _fingerprints(docs: DataFrame) -> DataFrame:
    """A narrow stored table: one row for each document, numbered, so that both ends of the
    exchange see the same blocks."""
    return staged(docs.select(F.monotonically_increasing_id().alias("row"),
                              F.col("doc_id").cast("long").alias("doc_id"),
                              F.xxhash64(_text()).alias("fingerprint"),
                              F.sha2(_text(), 256).alias("text_sha256")), "fingerprints")


def _suspects(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints that more than one document has."""
    owner_bits = owner_bits_for(prints.count())
    blocks = prints.select(F.shiftright("row", BLOCK_ROWS_LOG2).alias("block"), "fingerprint")

    def hashes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return distinct(rows["fingerprint"].to_numpy().astype(np.int64).view(np.uint64))

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        return messages(key[0].as_py(), hashes(rows)[0], owner_bits)

    def receive(rows: pa.Table, replies: pa.Table) -> pa.Table:
        sent, repeated = hashes(rows)
        return pa.table({"fingerprint": sent[flags(replies) | repeated].view(np.int64)})

    replies = repeated_elsewhere(blocks.groupBy("block").applyInArrow(send, MESSAGE_SCHEMA),
                                 owner_bits)
    found = blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        receive, "fingerprint long")
    return staged(found.distinct(), "suspects")


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` the group of identical texts it is in.

    Reads ``doc_id`` and ``text`` (null counts as empty) and returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``, one row for each input row. The row with the
    largest ``doc_id`` stays, a null ``doc_id`` being the smallest; of repeated rows with that id,
    exactly one stays. An empty table gives an empty one. Groups are told apart by their bytes and
    named by SHA-256; should two texts ever share a name, the job stops with an error.
    """
    prints = _fingerprints(docs)
    suspects = _suspects(prints)
    texts = (docs.select(_text().alias("text"))
             .join(suspects, F.xxhash64("text") == F.col("fingerprint"), "left_semi")
             .groupBy("text").count())
    checked = texts.groupBy(F.sha2("text", 256).alias("text_sha256")).agg(
        F.count("*").alias("texts"), F.sum("count").alias("group_size"))
    keepers = (prints.join(suspects, "fingerprint", "left_semi").groupBy("text_sha256")
               .agg(F.max(F.struct("doc_id", -F.col("row"))).alias("keeper")))
    groups = (checked.join(keepers, "text_sha256")
              .select("text_sha256", F.col("keeper.doc_id").alias("keep_id"),
                      (-F.col("keeper.col2")).alias("keep_row"),
                      F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
                          F.raise_error(F.lit("two texts share a SHA-256"))).alias("group_size")))
    alone = F.col("group_size").isNull()
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each text: the one with the largest ``doc_id``.

    All columns stay as they are, whatever their names. Null and empty texts are one text.
    """
    suspects = _suspects(_fingerprints(docs))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                        _text().alias("body"), F.xxhash64(_text()).alias("print"))
    is_suspect = F.col("print") == F.col("fingerprint")
    unique = keyed.join(suspects, is_suspect, "left_anti").select("row.*")
    order = F.struct("id", F.hash("row"))
    copied = (keyed.join(suspects, is_suspect, "left_semi").groupBy("body")
              .agg(F.max_by("row", order).alias("row")).select("row.*"))
    return unique.unionByName(copied)


def exact_dedup(spark, sf_dir: str) -> DataFrame:
    """Which documents are byte-identical, and which of each group stays."""
    return find_exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))


#: The groups of identical texts in DuckDB SQL, for tables without repeated ids.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
