"""The whole corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import sentencepiece

import corpus_pipeline
from tripflow.llm.sentencepiece import model_in_environment


def test_every_stage_takes_effect(spark, tmp_path, monkeypatch):
    rng = random.Random(21)

    def text(n):
        return " ".join(rng.choice(["sun", "moon", "tree", "river", "stone", "Größe"]) + str(rng.randrange(999)) for _ in range(n))

    clean = {i: text(60 + i % 9) for i in range(40)}
    near = clean[3].rsplit(" ", 2)[0] + " other end"
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}") for i, t in clean.items()]
    rows += [(50, clean[1], "en", "s1"), (51, near, "en", "s0"), (52, None, None, None), (53, "12 34 !", "en", "s0"), (54, "", None, "s1")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    kept, staged = {}, corpus_pipeline.staged

    def remember(df, name):
        kept[name] = staged(df, name)
        return kept[name]

    monkeypatch.setattr(corpus_pipeline, "staged", remember)
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {name: sorted(r.doc_id for r in df.collect()) for name, df in kept.items()}
    assert ids["language_id"] == [*range(40), 50, 51]
    assert ids["exact_dedup"] == [0, *range(2, 40), 50, 51]
    assert ids["near_dedup"] == [0, *range(2, 40), 50]
    sizes = {i: len(t.split()) for i, t in clean.items()} | {50: len(clean[1].split())}
    words = {s: [sum(sizes[i] for i in ids[stage] if (1 if i == 50 else i % 3) == s) for stage in ("near_dedup", "source_mix")]
             for s in range(3)}
    total, weights = sum(before for before, _ in words.values()), (5, 2, 1)
    assert all(abs(after - total * w / 8) <= max(sizes.values()) for (_, after), w in zip(words.values(), weights))
    library = sentencepiece.SentencePieceProcessor(model_file=model_in_environment())
    texts = clean | {50: clean[1]}
    assert sorted(r.doc_id for r in tokens) == ids["source_mix"]
    assert all(r.ids == library.encode(texts[r.doc_id]) for r in tokens)
