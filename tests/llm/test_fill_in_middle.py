"""Rearranged texts against a plain regular expression. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from tripflow.llm import fill_in_middle as fim

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def _texts():
    rng = random.Random(6)
    shared = "".join(rng.choice("ab é漢𝒳,\n") * rng.randrange(1, 9) for _ in range(4000))
    texts = [None, "", "a", "é", "<", "x<P>y", "<M", "a" * 50_000, "é" * 20_000, shared, "q" + shared,
             shared[:9000] + "Zz" + shared[9000:], "letters" + shared * 3 + "letters"]
    return texts + ["".join(rng.choice("ab <PSM>é\n") for _ in range(rng.randrange(60))) for _ in range(200)]


def _expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_back(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, output string")
    got = fim.rearrange(docs, batch_bytes=1000).withColumn("back", fim.restored(F.col("output"), F.col("form")))
    rows = got.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fim.rearrange(docs.where("doc_id < 0")).count() == 0
    assert fim.rearrange(docs.select(F.lit(None).alias("doc_id"), "text")).count() == len(texts)


def test_equal_passages_are_summed_up_once():
    rng = random.Random(8)
    shared = bytes(rng.choices(b"abc ,.", k=60_000))
    summaries = fim.ChunkSummaries()
    summaries.index(b"one" + shared)
    before = len(summaries.known)
    ends, counts = summaries.index(b"another start " + shared)
    assert before > 20 and len(summaries.known) - before <= 2
    assert counts[-1] == len(UNIT.findall(("another start " + shared.decode())))
    small = fim.ChunkSummaries(remembered_bytes=5000)
    assert small.index(shared)[1] == summaries.index(shared)[1] and len(small.known) < 20


def test_borders_do_not_depend_on_block_size():
    data = bytes(random.Random(9).choices(b"abcdef ", k=30_000))
    assert fim.chunk_ends(data, block=1000) == fim.chunk_ends(data) and fim.chunk_ends(b"") == []
