"""Scoring texts by quality, learned from pairs of a better and a worse text.

In the Bradley-Terry model the better text of a pair wins with a chance that grows with the
difference of two scores. With scores linear in a text's features, that is a logistic regression on
feature differences, fitted to a sample. A text passes if its score lies above the quantile that parts
all labelled texts in the shares of their labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.sampling import fold, sample_per_label
from tripflow.llm.staging import staged

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, [32, *range(9, 14)])
_COMMA = np.isin(_BYTES, [*b".,\n"])
_MARK = (_BYTES < 128) & ~(_UPPER | _LOWER | _DIGIT | _SPACE | _COMMA)


def features(text: str | None) -> list[float]:
    """Shares of upper case, digits, stops and marks; word length; variety of words, lines and bytes;
    and length. An empty text has zeros."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * 9
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = lambda kind: float(counts[kind].sum()) / len(data)
    lines = data.split(b"\n")
    varied = len(set(words)) / len(words) ** 0.8
    packed = len(zlib.compress(data, 1)) / (len(data) + 20)
    return [share(_UPPER), share(_DIGIT), share(_COMMA), share(_MARK), np.log(len(data) / len(words)),
            varied, len(set(lines)) / len(lines), packed, np.log(len(words))]


@dataclass(frozen=True)
class QualityModel:
    center: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; texts at the threshold have 0.5."""
        raw = (rows - self.center) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def _featured(docs: DataFrame, extra: list[str]) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(t) for t in batch["text"].to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in extra), rows], [*extra, "features"])

    types = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in extra)
    return docs.select(*extra, "text").mapInArrow(measure, f"{types}, features array<double>")


def train_quality(labelled: DataFrame, rows_per_label: int = 5000, rivals: int = 8) -> QualityModel:
    """Learn from ``text`` and ``quality`` (1 better than 0).

    The weights come from about ``rows_per_label`` rows of each label, the threshold from all. Each
    better text of the sample meets ``rivals`` worse ones. Rows without a label are left out.
    Without both labels there is nothing to learn, and every text gets the same score.
    """
    return _fit(_featured(labelled.where("quality IN (0, 1)"), ["doc_id", "quality"]), rows_per_label, rivals)


def _fit(measured: DataFrame, rows_per_label: int = 5000, rivals: int = 8) -> QualityModel:
    """``train_quality`` from ``doc_id``, ``quality`` and ``features``."""
    everything = staged(measured, "quality_features")
    sample = staged(sample_per_label(everything, "quality", rows_per_label), "quality_sample")
    stats = sample.select("quality", *[F.col("features")[i].alias(f"f{i}") for i in range(9)]).toPandas()
    values, good = stats.drop(columns="quality").to_numpy(), stats.quality.to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(9), np.zeros(9), -1.0 if len(good) and good.all() else 1.0)
    scale = values.std(axis=0) + 1e-9
    scaled = F.zip_with("features", F.array(*map(F.lit, scale.tolist())), lambda x, s: x / s)
    ranked = sample.select("quality", scaled.alias("f"), F.row_number().over(
        Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "features")).alias("rank"))
    better = ranked.where("quality = 1").select(F.col("f").alias("better"), F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(rivals - 1)),
        lambda k: F.pmod(F.col("rank") * rivals + k, F.lit(int((~good).sum()))) + 1)).alias("rank"))
    pairs = better.join(ranked.where("quality = 0").select("rank", F.col("f").alias("worse")), "rank")
    # Every other pair is turned round, so that both outcomes occur.
    sign = F.when(F.pmod(F.xxhash64("better", "worse"), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    duels = pairs.select(sign.alias("sign"), "better", "worse").select(
        (F.col("sign") > 0).cast("double").alias("label"),
        array_to_vector(F.zip_with("better", "worse", lambda b, w: (b - w) * F.col("sign"))).alias("features"))
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3,
                                maxIter=50).fit(staged(duels.select("label", "features"), "duels"))
    weights, center = fitted.coefficients.toArray() / scale, values.mean(axis=0)
    score = sum((F.col("features")[i] - float(c)) * float(w) for i, (c, w) in enumerate(zip(center, weights)))
    worse, rows = everything.agg(F.count_if(F.col("quality") == 0), F.count("*")).first()
    # The scores on both sides of the cut; exact up to 100,000 rows, then off by 1 in 100,000 at most.
    beside = everything.agg(F.percentile_approx(
        score, [(worse - 0.5) / rows, (worse + 0.5) / rows], 100_000)).first()[0]
    return QualityModel(center, weights, sum(beside) / 2)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of each whole ``text``, one row
    for each input row. Null counts as empty. An empty table gives an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t) for t in batch["text"].to_pylist()], float).reshape(-1, 9)
            scores = model.scores(rows)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": scores,
                                              "predicted": (scores >= 0.5).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int")


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """The quality of every document; labels of a third of them are held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = (spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold(3) != 1)
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
              .where("quality = most AND quality IN (0, 1)").drop("most"))
    # Texts are measured where they are read, so only their features travel to the labels.
    found = score_quality(docs, _fit(_featured(docs, ["doc_id"]).join(labels, "doc_id")))
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")
