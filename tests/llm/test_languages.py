"""Costs of a text in each language against probabilities worked out letter by letter."""

from __future__ import annotations

import math

import pytest

from tripflow.llm import language_id

TEXTS = {"aa": ["abab abba é", "ab aab"], "bb": ["bcbc cbbc 漢", None, "cab"]}


def _chance(texts, context, byte):
    """Of ``byte`` after ``context``, with an escape to the next shorter context."""
    follow = [t[i] for t in texts for i in range(3, len(t)) if t[i - len(context):i] == context]
    below = _chance(texts, context[1:], byte) if context else 1 / 256
    kinds = len(set(follow))
    if byte in follow:
        return follow.count(byte) / (len(follow) + kinds)
    return below * kinds / (len(follow) + kinds) if follow else below


def test_costs_are_exact_code_lengths(spark):
    rows = [(i, t, lang) for lang, texts in TEXTS.items() for i, t in enumerate(texts)]
    model = language_id.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]
    for text in ("ABBA cab", "é漢x", ""):
        data = b"   " + text.lower().encode()
        for lang, nats in zip(model.languages, model.costs(text)):
            learned = [b"   " + t.encode() for t in TEXTS[lang] if t]
            expected = -sum(math.log(_chance(learned, data[i - 3:i], data[i])) for i in range(3, len(data)))
            assert nats == pytest.approx(expected, rel=1e-5)


def test_long_texts_are_scored_in_segments(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "abc cab", "x"), (2, "bcd", "y")], "doc_id long, text string, lang string")
    model = language_id.train_languages(rows, most_languages=1, most_contexts=9)
    assert model.languages == ["x"] and len(model.nats) == 9 * 256
    whole = model.costs("abcab" * 50)
    monkeypatch.setattr(language_id, "SEGMENT", 7)
    assert model.costs("abcab" * 50) == pytest.approx(whole)
