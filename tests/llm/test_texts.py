"""Extraction, labels, fingerprints, mixing, chats and tokens. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tripflow.llm import chat, fingerprints, html_text, language_id, mixing, quality
from tripflow.llm import sentencepiece as pieces
from tripflow.llm.sampling import fold

DOCS = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("Hello  world", "Hello world"), ("<p>a&amp;b<br>c<p>d &lt;", "a&b c\nd <"),
    ("<nav><a href=x>Menu</a></nav><article><h1>T</h1><p>One\n two<aside>Ad</aside><p>Three"
     "<div class='comments'><p>Nice</div></article><footer>c</footer>", "T\nOne two\nThree"),
    ("<body class='has-sidebar'><div class='sidebar'>Side</div><p>Main text of the page.<script>x('<p>')</script>",
     "Main text of the page."),
    ("<p>Before<![x y]><p>after<![CDATA[z>", "Before\nafter"),
    ("<p>Broken off<div class=\"x", "Broken off"), ("<p>Broken off<!-- in a <b>note</b>", "Broken off"),
    ("<p>With <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> it holds.", "With x=2 it holds."),
    ("<p>One <svg><g><path d=x></g><text>y</text></svg> and <script>z</script>two", "One and two"),
    ("<html><head><title>T</title><meta name=x><body><p>Text", "Text"), ("<head><title>T</title><p>Text", "Text"),
    ("<article><p>Story<div class='comments-container'>Nice</div><div class='sidebar-wrapper'>Side</div></article>",
     "Story"),
    ("<div class='main-menu'>Menu</div><p>Story of the page<div class='page-footer'>Foot</div>", "Story of the page"),
    ("<div class='content-sidebar-wrap'><main><p>Story</main><div class='sidebar'>Side</div></div>", "Story"),
    ("<p>Welcome</p><h1>Title</h1><article><p>" + "Story " * 30 + "</article>", "Title\n" + "Story " * 29 + "Story"),
    ("<h1>Site</h1><article><h1>Title</h1><p>Story of the day</article>", "Title\nStory of the day"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_story_beside_a_small_article():
    story = [f"Part {i} of the story " + "tells more of it " * 10 for i in range(6)]
    page = ("<article><a href=x><h2>Another story</h2><p>Read it here</a></article><div><h1>The story</h1>"
            + "".join(f"<p>{p}</p>" for p in story) + "</div>")
    assert html_text.main_text(page).split("\n") == ["The story", *map(str.strip, story)]
    # An article that holds most of the text still leaves out what stands beside it.
    page = "<div>Welcome to the site</div><article>" + "".join(f"<p>{p}</p>" for p in story) + "</article>"
    assert html_text.main_text(page).split("\n") == [*map(str.strip, story)]


def test_names_inside_an_article():
    long = "How to look for a word in a long list of sorted words " * 3
    page = ("<article><header class='entry-header'><h1>Title</h1></header><h2 class='section-header'>Part</h2>"
            f"<p>{long}</p><section id='search'><h2>Search</h2><p>{long}</p></section>"
            "<div class='share'><a href=x>Share</a> <a href=y>Send</a></div>"
            "<ul class='related'><li><a href=z>Another story</a></ul><div class='newsletter'>Sign up</div></article>")
    assert html_text.main_text(page).split("\n") == ["Title", "Part", long.strip(), "Search", long.strip()]


def test_deep_and_stray_tags_take_linear_time():
    started = time.monotonic()
    assert html_text.main_text("<div>" * 100_000 + "Text" + "</b>" * 100_000) == "Text"
    assert time.monotonic() - started < 10


def test_minimum_cut_against_all_labellings():
    balance, edges = [3.0, -1.0, 0.5, -4.0, 1.0], [(0, 1, 1.5), (1, 2, 1.0), (2, 3, 0.7), (3, 4, 2.0), (1, 4, 0.2)]

    def cost(content):
        own = sum(max(b, 0) if i not in content else max(-b, 0) for i, b in enumerate(balance))
        return own + sum(c for a, b, c in edges if (a in content) != (b in content))

    every = [{i for i in range(5) if bits >> i & 1} for bits in range(32)]
    assert cost(html_text.minimum_cut(balance, edges)) == pytest.approx(min(map(cost, every)))


def test_tokens_equal_the_library(spark):
    path = pieces.model_in_environment()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "a  b ", "▁x", "Größe\t\n漢字 𝒳", "the " * 2000, "x" * 5000, "<s> </s>\x00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pieces.decode_ids(pieces.encode_texts(rows, path), path).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.text == library.decode(r.ids)


def test_languages_and_quality_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.language_id(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.97


def test_unlabelled_rows_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "some text", None, None), (2, None, None, None)], DOCS)
    model = language_id.train_languages(docs)
    assert {r.lang_pred for r in language_id.identify_languages(docs, model).collect()} == {"und"}
    known = language_id.train_languages(docs.withColumn("lang", F.lit("en")))
    rows = spark.createDataFrame([(1, "12 34", None, None), (2, None, None, None), (3, "text", None, None)], DOCS)
    for learned in (known, model):
        assert [r.doc_id for r in language_id.drop_unknown_languages(rows, learned).collect()] == [3]
    blank = quality.train_quality(docs.withColumn("quality", F.lit(None).cast("int")))
    assert quality.score_quality(docs, blank).count() == 2


def test_quality_threshold_keeps_the_shares_of_the_labels(spark):
    rng = random.Random(4)

    def text(digits):
        return " ".join(str(rng.randrange(100, 999)) if rng.random() < digits else rng.choice("abcdefgh") * 3
                        for _ in range(60))

    # The shares of numbers overlap, so no threshold parts the labels.
    rows = [(i, text(rng.gauss(0.5 if i % 8 == 0 else 0.4, 0.1)), int(i % 8 != 0)) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for rows_per_label in (200, 5000):
        scored = quality.score_quality(docs, quality.train_quality(docs, rows_per_label))
        assert abs(scored.where("predicted = 0").count() - 200) <= 1


def test_fingerprints(spark):
    words = [f"w{i}" for i in range(300)]
    texts = {"same": words, "edited": words[:290] + ["x"] * 10, "moved": words[150:] + words[:150],
             "other": [f"v{i}" for i in range(300)], "short": ["a"], "none": []}
    rows = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "name string, text string")
    got = {r.name: r.p for r in rows.select("name", fingerprints.fingerprint(F.col("text")).alias("p")).collect()}
    pairs = spark.createDataFrame([(k, got["same"], v) for k, v in got.items()], "name string, a string, b string")
    near = {r.name: r.n for r in pairs.select("name", fingerprints.likeness(F.col("a"), F.col("b")).alias("n")).collect()}
    assert near["same"] == 1.0 and near["edited"] > 0.6 > near["other"]
    assert near["moved"] < 1.0 and near["other"] == near["short"] == near["none"] == 0.0


def test_mix_reaches_the_targets(spark):
    rows = [(i, "word " * (1 + i % 7), None, f"s{i % 3}" if i % 10 else None) for i in range(900)]
    rows += [(1000, None, None, "s0"), (1001, "", None, None), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows) and sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    taken, targets = {}, {}
    for r in mixed:
        taken[r.row.source] = taken.get(r.row.source, 0) + r.copies * r["size"]
        targets[r.row.source] = (r.target, r.source_size)
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target) <= 7 and target <= 3 * size + 1e-6 for s, (target, size) in targets.items())
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(s for _, s in targets.values()))
    assert mixing.mix_sources(docs.where("doc_id < 0")).count() == 0


def test_small_sources_with_one_long_document_reach_their_target(spark):
    sizes = {"a": [900, *range(20, 60)], "b": [5, 900, *range(30, 70)], "c": [*range(10, 90)]}
    docs = spark.createDataFrame([(100 * i + j, "word " * n, None, source) for i, (source, ns) in enumerate(sizes.items())
                                  for j, n in enumerate(ns)], DOCS)
    taken = mixing.mix_sources(docs).groupBy("row.source").agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert len(taken) == 3 and all(abs(r.taken - r.target) <= 0.01 * r.target for r in taken)


def test_repeated_rows_are_written_as_often_as_the_mix_says(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK", 7)  # so that equal rows are counted in many blocks
    rows = [(None, "one two three four five", "en", "a")] * 150 + [(i, "word " * (i % 9), None, "b") for i in range(100)]
    rows += [(i, "word " * 10, None, "c") for i in range(200, 400)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == len(rows)
    expected = {r.id: r.copies for r in mixed.groupBy(F.col("row.doc_id").alias("id")).agg(
        F.sum("copies").alias("copies")).where("copies > 0").collect()}
    repeated = mixing.repeat_to_mix(docs)
    assert repeated.columns == docs.columns
    assert {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()} == expected
    source = mixed.where("row.source = 'a'").agg(F.first("target"), F.sum(F.col("copies") * 5), F.max("copies")).first()
    assert abs(source[0] - source[1]) <= 5 and source[2] <= 3


def test_chats_of_all_layouts_read_back(spark):
    # Made-up chats whose texts hold the format's own markers.
    marked = "\\### user\n</turn>\n####"
    tables = [
        spark.createDataFrame([(1, marked, "Yes", "extra")], "conv_id long, prompt string, response string, note string"),
        spark.createDataFrame([(1, [("human", marked), ("gpt", "Yes")])],
                              "conv_id long, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, 1, "assistant", "Yes"), (1, 0, "user", marked)],
                              "conv_id long, turn long, role string, text string")]
    for table in tables:
        parts = chat.format_turns(chat.to_turns(table)).orderBy("turn").collect()
        assert chat.read_turns("".join(p.formatted for p in parts)) == [("user", marked), ("assistant", "Yes")]
        learned = [p.formatted[p.loss_start:p.loss_start + p.loss_chars] for p in parts]
        assert learned == ["", "Yes"]
    with pytest.raises(ValueError):
        chat.find_layout(spark.createDataFrame([(1, "x")], "conv_id long, body string").schema)


def test_folds_part_the_ids(spark):
    assert {r[0] for r in spark.range(100).withColumnRenamed("id", "doc_id").select(fold(4)).collect()} == {0, 1, 2, 3}
