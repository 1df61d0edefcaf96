"""Removing passages that occur more than once in a corpus.

The corpus is parsed against itself in the manner of relative Lempel-Ziv: every block of documents
is a reference that indexes where each run of ``min_words`` words starts, each document is cut
greedily into the longest factors that the references hold, and factors of at least ``min_words``
words are duplicates. The index is spread over owners of hash ranges, so one exchange of compressed
hashes answers for all reference blocks at once. Each window is looked up by itself, also where one
factor ends and the next begins, so no copied passage is missed at a factor's edge.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.exchange import (MESSAGE_SCHEMA, contained, distinct, flags, messages,
                                   owner_bits_for, repeated_elsewhere)
from tripflow.llm.words import hash_windows, hash_words

_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                     ("spans", pa.list_(pa.list_(pa.int64()))), ("kept_text", pa.string())])


def factors(found: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Word ranges covered by windows that occur elsewhere. ``found`` has a flag for each window;
    a factor goes on while the next window that overlaps or touches it is found too."""
    starts = np.flatnonzero(found)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > width)
    first = starts[np.concatenate([[0], breaks + 1])]
    last = starts[np.concatenate([breaks, [len(starts) - 1]])]
    return list(zip(first.tolist(), (last + width).tolist()))


def _windows(texts: pa.ChunkedArray, width: int) -> tuple[list[list[bytes]], list[np.ndarray]]:
    words = [(t or b"").split() for t in texts.cast(pa.binary()).to_pylist()]
    return words, [hash_windows(hash_words(w), width) for w in words]


def remove_repeated_passages(docs: DataFrame, min_words: int = 35,
                             block_chars: int = 8_000_000) -> DataFrame:
    """Each document without the words covered by a repeated window of ``min_words`` words.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (ranges
    of removed words) and ``kept_text`` (the kept words joined by one space), one row for each input
    row. A null or empty text has no words. A row that occurs twice is a copy of itself, so its
    long enough texts go. An empty table gives an empty one. ``block_chars`` bounds what a task
    holds at once, apart from a single longer document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(chars / block_chars))
    owner_bits = owner_bits_for(chars / 6)
    blocks = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"),
                         "doc_id", "text")

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        _, windows = _windows(rows["text"], min_words)
        return messages(key[0].as_py(), distinct(np.concatenate(windows))[0], owner_bits)

    def cut(rows: pa.Table, replies: pa.Table) -> pa.Table:
        words, windows = _windows(rows["text"], min_words)
        hashes = np.concatenate(windows or [np.empty(0, np.uint64)])
        sent, repeated = distinct(hashes)
        found = contained(hashes, sent[flags(replies) | repeated])
        out, ends = [], np.cumsum([len(w) for w in windows])
        for own, end, n in zip(words, ends, map(len, windows)):
            kept, at = [], 0
            spans = factors(found[end - n:end], min_words)
            for start, stop in spans:
                kept += own[at:start]
                at = stop
            kept += own[at:]
            out.append((len(own), len(own) - len(kept), spans, b" ".join(kept).decode()))
        columns = [rows["doc_id"].to_pylist(), *(zip(*out) if out else [[]] * 4)]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, _RESULT)], schema=_RESULT)

    replies = repeated_elsewhere(blocks.groupBy("block").applyInArrow(send, MESSAGE_SCHEMA),
                                 owner_bits)
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, spans array<array<long>>, kept_text string")


def substring_dedup(spark, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 repeated words are gone."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2("kept_text", 256).alias("kept_sha256"))
