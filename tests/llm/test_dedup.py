"""Copies, near copies and repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import duckdb
import numpy as np
import pytest

from tests.helpers import assert_matches_sql
from tripflow.llm import exact_dedup, exchange, near_dedup, substring_dedup
from tripflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, row string"


def _words(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Ids and texts: near copies of several distances, exact copies, nulls, empty, short and long texts."""
    rng = random.Random(5)
    texts = [None, None, "", "  \n", "one", "One", "one two", _words(rng, 30_000)]
    for changes in range(0, 40, 2):
        base = _words(random.Random(1), 200).split(" ")
        for place in rng.sample(range(200), changes):
            base[place] = "changed" + str(rng.random())
        texts.append(" ".join(base))
    texts += [_words(random.Random(2), 80)] * 5 + [_words(rng, 50) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [rows[10], rows[10]]  # repeated rows


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "xx", "clash") for i, t in rows], SCHEMA).repartition(3)


def test_golomb_code_round_trip():
    rng = np.random.default_rng(3)
    for n in (1, 2, 1000):
        values = np.unique(rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
        assert (exchange.decode(len(values), *exchange.encode(values)) == values).all()


def test_exact_copies(spark, odd_texts):
    rows = exact_dedup.find_exact_copies(_frame(spark, odd_texts)).collect()
    groups = {}
    for i, text in odd_texts:
        groups.setdefault(text or "", []).append(i)
    assert len(rows) == len(odd_texts)
    for r in rows:
        ids = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        assert (r.keep_id, r.group_size) == (max(ids), len(ids))
    assert sum(r.kept for r in rows) == len(groups)
    left = exact_dedup.drop_exact_copies(_frame(spark, odd_texts))
    assert left.columns == ["doc_id", "text", "lang", "row"]
    assert sorted(r.text or "" for r in left.collect()) == sorted(groups)


def test_exact_copies_match_sql(spark, sf_small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(sf_small, 'documents.parquet')}'")
    assert_matches_sql(exact_dedup.exact_dedup(spark, sf_small), con, exact_dedup.EXACT_COPIES_SQL)


def _near_groups(rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    lowest = {g: min(rows[k][0] for k, h in enumerate(group) if h == g) for g in set(group)}
    return sorted((rows[k][0], len(sets[k]), lowest[g]) for k, g in enumerate(group))


@pytest.mark.parametrize("bucket_items", [4_000_000, 500])
def test_near_copies(spark, odd_texts, bucket_items):
    found = near_dedup.find_near_copies(_frame(spark, odd_texts), bucket_items)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == _near_groups(odd_texts)


def test_sketches_merge_and_tell_likely_pairs():
    items = np.random.default_rng(1).integers(0, 1 << 63, 3000, np.uint64)
    parts = [near_dedup.sketch(items[:1000]), near_dedup.sketch(items[1000:])]
    whole = near_dedup.sketch(items)
    assert (np.maximum(*parts) == whole).all()
    others = np.array([near_dedup.sketch(items[:2700]), near_dedup.sketch(items[1400:] + np.uint64(1))])
    assert near_dedup.likely_similar(whole, 3000, others, np.array([2700, 1600])).tolist() == [True, False]


def test_half_of_the_registers_are_enough_to_compare():
    mine = np.full(96, 9000, "<u2")
    other = mine.copy()
    other[:23] += 50
    other[23:46] -= 50
    assert near_dedup.likely_similar(mine, 500, other[None], np.array([500])).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_passages(spark):
    rng = random.Random(9)
    shared, chorus = _words(rng, 50), _words(rng, 36)
    rows = [(1, f"{_words(rng, 20)} {shared} {_words(rng, 9)}"), (2, f"{shared}\n{_words(rng, 40)}"),
            (3, f"{chorus} {_words(rng, 5)} {chorus}"), (4, _words(rng, 34)), (5, None), (6, ""),
            (7, " ".join(["la"] * 100)), (8, " ".join(shared.split()[:34])), (9, "same " * 40), (9, "same " * 40)]
    split = [(t or "").split() for _, t in rows]
    starts = {}
    for words in split:
        for i in range(len(words) - 34):
            starts[tuple(words[i:i + 35])] = starts.get(tuple(words[i:i + 35]), 0) + 1
    expected = []
    for (doc_id, _), words in zip(rows, split):
        gone = {k for i in range(len(words) - 34) if starts[tuple(words[i:i + 35])] > 1 for k in range(i, i + 35)}
        expected.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = substring_dedup.remove_repeated_passages(_frame(spark, rows), block_chars=300).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == sorted(expected)


def test_empty_tables(spark):
    none = _frame(spark, [(1, "x")]).where("doc_id = 0")
    for find in (exact_dedup.find_exact_copies, exact_dedup.drop_exact_copies, near_dedup.find_near_copies,
                 near_dedup.drop_near_copies, substring_dedup.remove_repeated_passages):
        assert find(none).count() == 0
