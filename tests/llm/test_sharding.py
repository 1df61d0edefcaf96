"""Shards against sizes counted by hand. All texts are made up for the tests."""

from __future__ import annotations

import zlib

import pytest

from tripflow.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, shard string, size int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in texts], SCHEMA).repartition(5)


TEXTS = ([(i, "é" * (i * 37 % 90)) for i in range(300)] + [(400, None), (401, ""), (None, "x"), (None, "x")]
         + [(7, "same id")] * 40)


@pytest.mark.parametrize("shards", [1, 4, 16])
def test_shards_are_contiguous_and_even(spark, shards):
    rows = sorted(assign_shards(_docs(spark, TEXTS), shards).collect(), key=lambda r: (r.shard, r.slot))
    keys = sorted((i is not None, i, zlib.crc32((t or "").encode()), len((t or "").encode()) + 1) for i, t in TEXTS)
    assert [(r.doc_id is not None, r.doc_id, r.text_crc32, r["size"]) for r in rows] == keys
    sizes = [0] * shards
    for r in rows:
        sizes[r.shard] += r["size"]
    share, largest = sum(sizes) / shards, max(r["size"] for r in rows)
    assert all(abs(s - share) <= largest for s in sizes)
    for shard in range(shards):
        slots = [r.slot for r in rows if r.shard == shard]
        assert slots == list(range(len(slots)))


def test_written_shards_hold_all_rows(spark, tmp_path):
    write_shards(_docs(spark, TEXTS), str(tmp_path / "out"), 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.columns == ["doc_id", "text", "shard", "size", "shard_"]
    assert sorted((str(r.doc_id), r.text or "") for r in back.collect()) == sorted((str(i), t or "") for i, t in TEXTS)
    counts = {r.shard_: r["count"] for r in back.groupBy("shard_").count().collect()}
    expected = {r.shard: r["count"] for r in assign_shards(_docs(spark, TEXTS), 4).groupBy("shard").count().collect()}
    assert counts == expected


def test_few_long_and_no_documents(spark):
    long = _docs(spark, [(1, "a"), (2, "b" * 100_000), (3, "c")])
    assert sorted((r.doc_id, r.shard) for r in assign_shards(long).collect()) == [(1, 0), (2, 8), (3, 15)]
    assert assign_shards(long.where("doc_id = 0")).count() == 0
