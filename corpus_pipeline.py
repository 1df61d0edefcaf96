"""From raw documents to training tokens, one stored table after the other.

Drops texts in no language, exact copies and near copies, repeats or leaves out documents so
that the sources reach their weights, and encodes what is left. Each stage is stored in the
cluster's checkpoint folder before the next one reads it, so a failure costs one stage.

    spark-submit --py-files tripflow.zip corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.exact_dedup import drop_exact_copies
from tripflow.llm.language_id import drop_unknown_languages, train_languages
from tripflow.llm.mixing import repeat_to_mix
from tripflow.llm.near_dedup import drop_near_copies
from tripflow.llm.sentencepiece import decode_ids, encode_texts, model_in_environment
from tripflow.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a letter, which puts it in one of the languages of the labelled ones;
    null texts and those of digits and marks alone go."""
    return drop_unknown_languages(docs, train_languages(docs))


def keep_one_of_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def bring_sources_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeat_to_mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and a digest of the text they decode to."""
    model = model_in_environment()
    return decode_ids(encode_texts(docs, model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_exact_copies),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mix", bring_sources_to_weights),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of all documents that the stages leave."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
