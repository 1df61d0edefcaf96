"""Finding groups of nearly identical documents.

Each document's set of word shingles is summarised by a SetSketch: registers that hold the smallest
of many exponential hash values on an exponential scale. Registers of parts merge by taking the
larger one. Sets that agree in a band of registers meet in a bucket. There the joint likelihood of
their registers tells which pairs may be similar enough, and their full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import slices
from tripflow.llm.components import connected_components
from tripflow.llm.exchange import distinct
from tripflow.llm.staging import staged
from tripflow.llm.words import hash_windows, hash_words, lower_ascii

SHINGLE_WORDS = 5
#: A pair is linked when 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 75
#: Two sets with three quarters in common miss each other in all bands once in 40 million pairs.
BANDS, BAND_REGISTERS = 32, 3
#: Pairs whose most likely similarity is lower than this are not compared: 6.8 standard errors.
LIKELY = 0.45
#: Registers count in steps of a factor BASE from 1 / RATE on.
BASE, RATE = 1.001, 20.0

_REGISTERS = BANDS * BAND_REGISTERS
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (_REGISTERS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.random.default_rng(8).integers(0, 1 << 63, (_REGISTERS, 1), np.uint64)


def shingles(text: bytes | None) -> np.ndarray:
    """Ascending distinct hashes of each run of five words, or of all words if there are fewer."""
    words = hash_words(lower_ascii(text or b"").split())
    return distinct(hash_windows(words, min(SHINGLE_WORDS, max(1, len(words)))))[0]


def sketch(items: np.ndarray, chunk: int = 16_384) -> np.ndarray:
    """The registers of a set of 64-bit hashes that isn't empty."""
    least = np.full(_REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(items), chunk):
        values = items[start:start + chunk] * _FACTORS + _SHIFTS
        np.minimum(least, values.min(axis=1), out=least)
    smallest = -np.log1p(-(least.astype(float) + 0.5) / 2.0 ** 64.0001)
    return np.clip(1 - np.log(smallest / RATE) / np.log(BASE), 0, 65_535).astype("<u2")


def likely_similar(mine: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray,
                   similarity: float = LIKELY) -> np.ndarray:
    """Whether the registers make a similarity above ``similarity`` the likeliest.

    The likelihood of a similarity, given how many registers are larger, smaller and equal, has a
    single peak. It lies above ``similarity`` where the likelihood still rises there.
    """
    above = (others < mine).sum(axis=1)
    below = (others > mine).sum(axis=1)
    equal = len(mine) - above - below
    u, v = size / (size + sizes), sizes / (size + sizes)
    step = (BASE - 1) / BASE

    def chance(x):
        return -np.log1p(-x * step) / np.log(BASE), step / (1 - x * step) / np.log(BASE)

    p, p_slope = chance(np.maximum(u - v * similarity, 1e-12))
    q, q_slope = chance(np.maximum(v - u * similarity, 1e-12))
    falls = above * v * p_slope / p + below * u * q_slope / q
    return equal * (v * p_slope + u * q_slope) / (1 - p - q) >= falls


def _numbered(items: np.ndarray, chunk: int = 1 << 18) -> tuple[np.ndarray, int]:
    """``items`` as numbers from 0 on, equal for equal ones, and how many differ."""
    known = distinct(items)[0]
    cells = np.empty(len(items), np.int32)
    for start in range(0, len(items), chunk):
        cells[start:start + chunk] = np.searchsorted(known, items[start:start + chunk])
    return cells, len(known)


def link_similar(items: np.ndarray, sizes: np.ndarray, registers: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all sets reachable from each other, one fewer than each group's size.

    ``items`` holds the sets one after the other, ``sizes`` their lengths.

    The search goes from a set to all similar ones not reached yet, so most pairs of a large group
    are never compared, and none that could join two groups is left out.
    """
    cells, different = _numbered(items)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(different, bool)
    left, links = np.arange(len(sizes)), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            fits = (100 * np.minimum(sizes[at], sizes[left]) >= MIN_PERCENT * np.maximum(sizes[at], sizes[left]))
            fits[fits] = likely_similar(registers[at], sizes[at], registers[left[fits]], sizes[left[fits]])
            marked[cells[starts[at]:starts[at + 1]]] = True
            for i in np.flatnonzero(fits):
                other = left[i]
                common = np.count_nonzero(marked[cells[starts[other]:starts[other + 1]]])
                fits[i] = 100 * common >= MIN_PERCENT * (sizes[at] + sizes[other] - common)
            marked[cells[starts[at]:starts[at + 1]]] = False
            links += [(int(at), int(other)) for other in left[fits]]
            reached += left[fits].tolist()
            left = left[~fits]
    return links


def _sketches(docs: DataFrame, with_sets: bool) -> DataFrame:
    """``doc_id``, the set's size, digest and registers, and if wanted the set itself."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            columns = {"doc_id": batch["doc_id"],
                       "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                       "set_id": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                       "registers": pa.array([sketch(s).tobytes() if len(s) else None for s in sets],
                                             pa.binary())}
            if with_sets:
                columns["items"] = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_shingles long, set_id binary, registers binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        summarise, schema + (", items binary" if with_sets else ""))


def _buckets(sets: DataFrame, bucket_items: int) -> DataFrame:
    """``set_id`` and the ``bucket`` and ``part`` it is compared in; only buckets of two or more.

    Buckets with the same members count once. One with more than ``bucket_items`` shingles is dealt
    into tiles, and each two tiles meet in a part of their own.
    """
    band = lambda i: F.xxhash64(i, F.expr("registers").substr(i * 2 * BAND_REGISTERS + 1, F.lit(2 * BAND_REGISTERS)))
    keyed = sets.select("set_id", "n_shingles", F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    shared = (keyed.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("items"),
        F.bit_xor(F.xxhash64("set_id")).alias("x"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y"))
        .where("n > 1").groupBy("n", "items", "x", "y").agg(F.min("bucket").alias("bucket")))
    tiles = F.ceil(F.col("items") / bucket_items).cast("int")
    tile = F.pmod(F.hash("set_id"), F.col("tiles"))
    met = keyed.select("set_id", "bucket").join(shared.select("bucket", tiles.alias("tiles")), "bucket")
    others = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: other != F.col("tile")))
    return (met.withColumn("tile", tile).withColumn("other", F.explode(others))
            .select("set_id", "bucket", F.struct(F.least("tile", "other").alias("low"),
                                                 F.greatest("tile", "other").alias("high")).alias("part")))


def _links(docs: DataFrame, sets: DataFrame, bucket_items: int) -> DataFrame:
    """Pairs of set digests that join all groups of similar sets."""
    met = staged(_buckets(sets, bucket_items), "buckets")
    wanted = met.select("set_id").distinct().join(sets.select("set_id", "sample_id"), "set_id")
    texts = docs.select("doc_id", "text").join(
        wanted.select("sample_id").distinct(), F.col("doc_id").eqNullSafe(F.col("sample_id")), "left_semi")
    full = _sketches(texts, with_sets=True).select("set_id", "registers", "items").dropDuplicates(["set_id"])

    def compare(rows: pa.Table) -> pa.Table:
        names = rows["set_id"].to_pylist()
        sets = rows["items"].combine_chunks()
        sizes = pc.binary_length(sets).to_numpy() // 8
        items = np.frombuffer(sets.buffers()[2], np.uint64)[np.frombuffer(sets.buffers()[1], np.int32)[sets.offset] // 8:]
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), "<u2").reshape(-1, _REGISTERS)
        links = link_similar(items[:sizes.sum()], sizes.astype(np.int64), registers)
        return pa.table({"a": pa.array([names[i] for i, _ in links], pa.binary()),
                         "b": pa.array([names[j] for _, j in links], pa.binary())})

    return (met.join(full, "set_id").groupBy("bucket", "part").applyInArrow(compare, "a binary, b binary"))


def find_near_copies(docs: DataFrame, bucket_items: int = 4_000_000) -> DataFrame:
    """For each row of ``docs`` the group of near copies it is in.

    Reads ``doc_id`` and ``text``. Documents are linked when their sets of five-word shingles have
    at least three quarters of their union in common, and grouped over any number of links. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group; null only if
    all are null) and ``set_id`` (a digest of the set), one row for each input row. A null or empty
    text, or one without words, has no shingles and is alone. An empty table gives an empty one.
    ``bucket_items`` bounds the shingles that one task compares at a time.
    """
    sketches = staged(_sketches(docs, with_sets=False), "sketches")
    sets = staged(sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("sample_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")), "sets")
    roots = connected_components(_links(docs, sets, bucket_items))
    rooted = sets.select("set_id", "sample_id").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "sample_id", F.coalesce("root", "set_id").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("sample_id").alias("component_id"))
    groups = staged(rooted.join(lowest, "root").select("set_id", "component_id"), "groups")
    grouped = sketches.where("n_shingles > 0").join(groups, "set_id")
    alone = sketches.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return grouped.unionByName(alone, allowMissingColumns=True).select(
        "doc_id", "n_shingles", "component_id", "set_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest ``doc_id``.

    All columns stay. Rows without words are no copies of each other and all stay. Rows that share a
    ``doc_id`` are judged together: all of them stay if one does.
    """
    found = find_near_copies(docs)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("kept_id")).distinct()
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("dropped_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    return (rows.join(dropped.join(kept, F.col("dropped_id") == F.col("kept_id"), "left_anti"),
                      F.col("id") == F.col("dropped_id"), "left_anti")
            .select("row.*"))


def near_dedup(spark, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents, and which document of each group stays."""
    found = find_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
