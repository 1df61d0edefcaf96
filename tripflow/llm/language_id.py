"""Telling a text's language by how well each language's statistics predict its bytes.

A tree of byte contexts of up to three bytes, the most frequent ones of all languages, counts for each
language what follows. A byte unseen after a context escapes to the next shorter one at a cost that the
counts give (prediction by partial matching). The counts are frozen after training, so the exact number
of bits a text takes in each language is a sum of table entries, each found by following the bytes
before a place down the tree; the language that needs the fewest is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import slices
from tripflow.llm.sampling import fold, sample_per_label
from tripflow.llm.staging import staged

#: Bytes of the longest contexts.
DEPTH = 3
UNKNOWN = "und"
#: Bytes scored at a time, which bounds the memory that a long text takes.
SEGMENT = 1 << 16


def has_letters(text: str) -> bool:
    return any(map(str.isalpha, text))


def _bytes(text: str) -> np.ndarray:
    """A text's bytes after as many spaces as a context may have."""
    return np.frombuffer(b" " * DEPTH + text.lower().encode(), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``steps[d]`` leads from a context of d bytes and the byte before it to the longer context, or
    back to itself where the tree has none; ``nats`` is what a byte after a context costs."""

    languages: list[str]
    steps: np.ndarray  # depth, context * 256 + byte -> context
    nats: np.ndarray   # context * 256 + byte, language -> cost

    def costs(self, text: str) -> np.ndarray:
        """Nats that a text takes in each language."""
        data, total = _bytes(text), np.zeros(len(self.languages))
        for start in range(0, len(data) - DEPTH, SEGMENT):
            taken = data[start:start + SEGMENT + DEPTH]
            context = np.zeros(len(taken) - DEPTH, np.int32)
            for depth in range(DEPTH):
                context = self.steps[depth][context * 256 + taken[DEPTH - 1 - depth:len(taken) - 1 - depth]]
            total += self.nats[context * 256 + taken[DEPTH:]].sum(axis=0, dtype=float)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a text and its probability among the languages."""
        if not self.languages or not has_letters(text or ""):
            return UNKNOWN, 0.0
        costs = self.costs(text)
        return self.languages[costs.argmin()], float(1 / np.exp(costs.min() - costs).sum())


def _context_tree(contexts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each context its next shorter one, and the ``steps`` of a model.

    A context is a one followed by its bytes, the latest last; ``contexts`` start with the empty one.
    """
    place = {context: i for i, context in enumerate(contexts)}
    shorter = np.zeros(len(contexts), np.int32)
    steps = np.tile(np.repeat(np.arange(len(contexts), dtype=np.int32), 256), (DEPTH, 1))
    for context, i in place.items():
        length = (context.bit_length() - 1) // 8
        if length:
            last = context & ((1 << 8 * (length - 1)) - 1)
            shorter[i] = place[1 << 8 * (length - 1) | last]
            steps[length - 1][shorter[i] * 256 + (context >> 8 * (length - 1) & 255)] = i
    return shorter, steps


def _context_nats(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Costs of each byte after each context, from one language's counts."""
    total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    chance = np.full(counts.shape, 1 / 256)
    for i, seen in enumerate(counts):  # shorter contexts come first
        below = chance[shorter[i]] if i else chance[0].copy()
        chance[i] = np.where(seen > 0, seen / max(total[i, 0] + kinds[i, 0], 1), escape[i] * below)
    return -np.log(chance)


def train_languages(labelled: DataFrame, rows_per_language: int = 2000, most_contexts: int = 2048,
                    most_languages: int = 64) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of about ``rows_per_language`` rows of each.

    Rows without text or ``lang`` are left out. Only the ``most_languages`` values of ``lang`` with the
    most rows are learned, so stray labels cannot swell the model. Spark counts the bytes; the driver
    receives counts for ``most_contexts`` contexts, however long the texts are.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    learned = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).select("lang")
    sample = sample_per_label(rows.join(F.broadcast(learned), "lang", "left_semi"), "lang", rows_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                b = _bytes(text.as_py()).astype(np.int64)
                runs = sum(b[k:len(b) - DEPTH + k] << 8 * (DEPTH - k) for k in range(DEPTH + 1))
                runs, n = np.unique(runs, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang.as_py()] * len(n), pa.string()),
                                                  "run": runs, "n": n})

    runs = staged(sample.select("text", "lang").mapInArrow(count, "lang string, run long, n long")
                  .groupBy("lang", "run").agg(F.sum("n").alias("n")), "byte_runs")
    before = F.shiftright("run", 8)
    followed = runs.select("lang", "n", F.col("run").bitwiseAND(255).alias("byte"), F.explode(F.array(*[
        before.bitwiseAND((1 << 8 * k) - 1).bitwiseOR(1 << 8 * k) for k in range(DEPTH + 1)])).alias("context"))
    # A context is at least as frequent as any longer one and has the smaller number, so it is chosen too.
    chosen = followed.groupBy("context").agg(F.sum("n").alias("all")).orderBy(F.desc("all"), "context").limit(most_contexts)
    found = (followed.join(F.broadcast(chosen.select("context")), "context")
             .groupBy("lang", "context", "byte").agg(F.sum("n").alias("n")).toPandas())
    if found.empty:
        return LanguageModel([], np.zeros((DEPTH, 0), np.int32), np.zeros((0, 0), np.float32))
    languages, contexts = sorted(found.lang.unique()), np.sort(found.context.unique())
    shorter, steps = _context_tree(contexts.tolist())
    counts = np.zeros((len(languages), len(contexts), 256))
    counts[np.searchsorted(languages, found.lang), np.searchsorted(contexts, found.context), found.byte] = found.n
    nats = np.stack([_context_nats(c, shorter).ravel() for c in counts], axis=1)
    return LanguageModel(languages, steps, nats.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each whole ``text``, one row for each input
    row. A text that is null or has no letter is ``und`` with score 0, as is all if ``model`` knows no
    language. An empty table gives an empty one."""
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "score": pa.array([sure for _, sure in found], pa.float64()),
                "lang_pred": pa.array([language for language, _ in found], pa.string())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        identify, "doc_id long, score double, lang_pred string").select("doc_id", "lang_pred", "score")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose text is in no language: null, or without a letter.

    Any other text is in the likeliest of the languages that ``model`` knows and stays, however
    unlikely that one is. If ``model`` knows none, each text with a letter stays too. All columns stay.
    """
    def known(text: str | None) -> bool:
        return model.predict(text)[0] != UNKNOWN if model.languages else has_letters(text or "")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([known(text.as_py()) for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def language_id(spark, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(docs, train_languages(docs.where(fold(4) != 2)))
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
