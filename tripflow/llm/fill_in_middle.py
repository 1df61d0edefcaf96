"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut in two places between units: runs of letters and single other characters. To find the
places, a rolling hash cuts the text into chunks whose borders depend on content alone, so passages
that documents share fall into equal chunks. A chunk's summary (how many units it has, and whether
letters touch its borders) is computed once and remembered under the chunk's bytes; adding up
summaries counts the units of a text and leads to the chunk that holds a cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, so many are rearranged, and of 100 of those, so many start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: A chunk ends where the hash of the last WINDOW bytes is below 2**32 / MEAN_BYTES, or after MOST_BYTES.
WINDOW, MEAN_BYTES, MOST_BYTES = 16, 1024, 8192
#: Bytes of chunks that a task remembers.
REMEMBERED_BYTES = 16 << 20

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # bytes inside a character
_KINDS = bytes(ord("a") if letter else ord(".") for letter in _LETTER)
_INSIDE = bytes(np.flatnonzero(_CONTINUES).astype(np.uint8))
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: bytes, block: int = 1 << 20) -> list[int]:
    """Where the chunks of ``data`` end. A border depends on the bytes right before it only."""
    borders: list[int] = []
    for start in range(0, len(data), block):
        taken = np.frombuffer(data, np.uint8)[max(0, start - WINDOW):start + block]
        sums = np.cumsum(_GEAR[taken], dtype=np.uint32)
        rolled = (sums[WINDOW:] - sums[:-WINDOW]) * np.uint32(0x9E3779B1)
        found = np.flatnonzero(rolled < (1 << 32) // MEAN_BYTES)
        borders += (found + max(0, start - WINDOW) + WINDOW + 1).tolist()
    ends = []
    for before, end in pairwise([0, *borders, len(data)]):
        ends += range(before + MOST_BYTES, end, MOST_BYTES)
        if end > before:
            ends.append(end)
    return ends


def unit_starts(data: bytes) -> np.ndarray:
    """Where the units of ``data`` begin; letters at its start count as a beginning."""
    taken = np.frombuffer(data, np.uint8)
    letter = _LETTER[taken]
    inside = _CONTINUES[taken]
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


class ChunkSummaries:
    """Units of chunks of text, computed once for equal chunks."""

    def __init__(self, remembered_bytes: int = REMEMBERED_BYTES):
        self.known: dict[bytes, tuple[int, bool, bool]] = {}
        self.left = self.most = remembered_bytes

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """Units that begin in ``chunk``, and whether it begins and ends with a letter."""
        found = self.known.get(chunk)
        if found is None:
            kinds = chunk.translate(_KINDS, _INSIDE)
            units = kinds.count(b".") + kinds.count(b".a") + kinds.startswith(b"a")
            found = units, bool(_LETTER[chunk[0]]), bool(_LETTER[chunk[-1]])
            self.left -= len(chunk)
            if self.left < 0:
                self.known, self.left = {}, self.most - len(chunk)
            self.known[chunk] = found
        return found

    def index(self, data: bytes) -> tuple[list[int], list[int]]:
        """For each chunk its end and how many units begin up to there."""
        ends, counts, total, open_letters, start = chunk_ends(data), [], 0, False, 0
        for end in ends:
            units, first, last = self.summary(data[start:end])
            total += units - (open_letters and first)
            counts.append(total)
            open_letters, start = last, end
        return ends, counts


def after_units(data: bytes, ends: list[int], counts: list[int], n: int) -> int:
    """Where the first ``n`` units of ``data`` end, from its ``index``."""
    if not counts or n >= counts[-1]:
        return len(data)
    at = int(np.searchsorted(counts, n, side="right"))
    start = ends[at - 1] if at else 0
    # One byte more on the left tells whether the chunk's first letters go on a unit.
    begins = unit_starts(data[max(0, start - 1):ends[at]]) + max(0, start - 1)
    return int(begins[begins >= start][n - (counts[at - 1] if at else 0)])


def _plan(doc_id: int | None, units: int, seed: int) -> tuple[int, int, str]:
    """The two cuts, in units, and the form that chance gives a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, kept, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    form = "plain" if kept % 100 >= REARRANGED else "spm" if order % 100 < SUFFIX_FIRST else "psm"
    return min(a % (units + 1), b % (units + 1)), max(a % (units + 1), b % (units + 1)), form


_RESULT = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                     ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def rearrange(docs: DataFrame, seed: int = 1, batch_bytes: int = 4 << 20) -> DataFrame:
    """Each document with its middle moved to the end, as ``output``.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``n`` (units of the whole text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``, one row for each input row. ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (the text as it is). Which one, and
    where the cuts fall, depends on ``seed`` and ``doc_id`` alone; a null id counts as an empty one.
    Null and empty texts and those that contain a marker stay plain; lengths of plain ones are null.
    An empty table gives an empty one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries, rows, held = ChunkSummaries(), [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                ends, counts = summaries.index(data)
                units = counts[-1] if counts else 0
                first, second, form = _plan(doc_id.as_py(), units, seed)
                if not data or any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE)):
                    form = "plain"
                if form == "plain":
                    rows.append((doc_id.as_py(), units, form, None, None, data.decode()))
                else:
                    a, b = (after_units(data, ends, counts, n) for n in (first, second))
                    prefix, middle, suffix = data[:a].decode(), data[a:b].decode(), data[b:].decode()
                    parts = ([PREFIX, prefix, SUFFIX, suffix] if form == "psm" else [SUFFIX, suffix, PREFIX, prefix])
                    rows.append((doc_id.as_py(), units, form, len(prefix), len(middle),
                                 "".join([*parts, MIDDLE, middle])))
                held += len(data)
                if held > batch_bytes:
                    yield packed(rows)
                    rows, held = [], 0
        if rows:
            yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RESULT)], schema=_RESULT)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given, from what it returned."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # none of them occurs in a rearranged text
    ordered = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(ordered)


def fill_in_middle(spark, sf_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text read back from it."""
    cut = rearrange(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
