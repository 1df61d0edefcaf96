"""Mixing sources to target weights by repeating or leaving out whole documents.

Every document of a source should be taken target / size times. The whole part of that number is
taken outright; the fraction is rounded to zero or one by pivotal sampling: two documents trade
probability until one of them is certain, keeping the expected number of words. Small groups settle
their documents at once, and what is left of each group moves up a tree of groups, so a source of
any size is spread over all tasks. Its last document may be a long one, whose rounding would leave a
small source far from its target, so a few documents of graded sizes then change over to make up for it.

Repeated rows count as one document of several copies until the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.staging import staged
from tripflow.llm.words import WORD_PATTERN

#: Weights of the sources in order of their names, starting over after the last.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
GROUP_SIZE = 32
#: Sizes that differ by less than a ninth or so are of one grade.
GRADES_PER_DOUBLING = 6
#: Rows written out at a time where one row is repeated very often.
CHUNK = 10_000


def _uniform(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words to take from each source, from a table of ``source`` and ``source_size``.

    The sources share the words of the whole corpus by weight. One that would need more than
    ``max_copies`` times its size gets just that, and the rest is shared out again. That settles
    where the others get ``level`` words for each unit of weight: sources are passed in order of
    the level at which they are full, until the next one is not.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.select(
        "source", "source_size", (max_copies * F.col("source_size")).alias("most"),
        F.element_at(F.array(*map(F.lit, weights)),
                     (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
                     .cast("int")).cast("double").alias("weight"))
    everything = Window.partitionBy()
    filled = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    open_at = F.when(F.col("most") >= F.col("level") * F.col("weight"),
                     F.struct(F.col("most") / F.col("weight"), F.col("level").alias("level")))
    return (weighted.withColumn("level", level)
            .withColumn("level", F.min(open_at).over(everything)["level"])
            .select("source", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).cast("double").alias("target")))


def _settle(groups: DataFrame) -> DataFrame:
    """Let the documents of each group trade until at most one keeps a fraction.

    The fold carries that one document (``open``) and the settled ones (``done``). Moving words
    from one document to the other keeps their sum; the odds keep every document's expectation.
    """
    one = groups.schema["items"].dataType.elementType.simpleString()

    def settled(item: Column, extra: Column) -> Column:
        return F.struct(*(item[c] for c in ("row", "size", "rows", "whole")), extra.cast("double").alias("part"))

    def trade(state: Column, new: Column) -> Column:
        old = state["open"]
        a, b = old["size"] * old["part"], new["size"] * new["part"]
        up = F.least(old["size"] - a, b)
        down = F.least(a, new["size"] - b)
        luck = _uniform(old["row"]["doc_id"], new["row"]["doc_id"], a, b)
        moved = F.when(luck * (up + down) < down, up).otherwise(-down)
        p = F.round((a + moved) / old["size"], 12)
        q = F.round((b - moved) / new["size"], 12)
        old_done = (p == 0) | (p == 1)
        after_old, after_new = settled(old, p), settled(new, q)
        return (F.when(old.isNull(), F.struct(new.alias("open"), state["done"].alias("done")))
                .otherwise(F.struct(
                    F.when(old_done, after_new).otherwise(after_old).alias("open"),
                    F.concat(state["done"], F.array(F.when(old_done, after_old).otherwise(after_new)))
                    .alias("done"))))

    start = F.struct(F.lit(None).cast(one).alias("open"),
                     F.array().cast(f"array<{one}>").alias("done"))
    return groups.withColumn("state", F.aggregate("items", start, trade))


def _come_closer(rounded: DataFrame, targets: DataFrame) -> DataFrame:
    """``rounded`` with ``copies`` changed by one where that brings a source nearer to its target.

    Each source offers one document of each size grade for taking once more and one for taking once
    less, never beyond the two whole numbers around its share. From the longest on, a change is made
    if less is missing, or too much, after it.
    """
    change = F.when(F.col("copies") == F.col("whole"), 1).otherwise(-1)
    offers = (rounded.where("free").groupBy(
        F.col("row.source").alias("source"), change.alias("change"),
        F.floor(F.log2("size") * GRADES_PER_DOUBLING).alias("grade"))
        .agg(F.min(F.struct(_uniform("row").alias("luck"), "row", "size")).alias("doc"))
        .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("doc.size", "change", "doc.row")), False)
                               .alias("offers")))
    taken = rounded.groupBy(F.col("row.source").alias("of")).agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    missing = (targets.join(taken, F.col("source").eqNullSafe(F.col("of")))
               .select("of", (F.col("target") - F.col("taken")).cast("double").alias("missing")))
    one = offers.schema["offers"].dataType.simpleString()

    def decide(state: Column, offer: Column) -> Column:
        after = state["missing"] - offer["size"] * offer["change"]
        return F.when(F.abs(after) < F.abs(state["missing"]), F.struct(
            after.alias("missing"), F.concat(state["made"], F.array(offer)).alias("made"))).otherwise(state)

    start = F.struct(F.col("missing"), F.array().cast(one).alias("made"))
    made = (offers.join(missing, F.col("source").eqNullSafe(F.col("of")))
            .select(F.explode(F.aggregate("offers", start, decide)["made"]).alias("offer"))
            .select(F.col("offer.row").alias("changed"), "offer.change"))
    return (rounded.join(made, F.col("row").eqNullSafe(F.col("changed")), "left")
            .withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("changed", "change"))


def _row_key() -> Column:
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                    F.xxhash64(F.coalesce("text", F.lit(""))).alias("print"))


def _share_of(place: Column) -> Column:
    """Copies of the row at ``place`` (from 0) among ``rows`` equal ones that share ``copies``."""
    return (F.floor(F.col("copies") / F.col("rows"))
            + (place < F.col("copies") % F.col("rows")).cast("long")).cast("long")


def mix_distinct(docs: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix with one line for each different ``row`` (id, source and text): how many ``rows`` of
    the input it stands for and how many ``copies`` all of them are taken together. Otherwise as
    ``mix_sources``."""
    sized = staged(docs.select(
        _row_key().alias("row"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
        .groupBy("row", "size").agg(F.count("*").alias("rows")), "sizes")
    sources = staged(sized.groupBy(F.col("row.source").alias("source")).agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("n_docs")), "sources")
    n_docs = sources.select("source", "n_docs").withColumnRenamed("source", "of")
    targets = staged(source_targets(sources, weights, max_copies)
                     .join(n_docs, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (sized.join(targets, F.col("row.source").eqNullSafe(F.col("source")))
              .select("row", "size", "rows", F.col("n_docs").alias("units"), share.alias("share"))
              .withColumn("all", F.col("share") * F.col("rows"))
              .select("row", "size", "rows", "units", "share", F.floor("all").alias("whole"),
                      F.round(F.col("all") - F.floor("all"), 12).alias("part")))
    undecided = (F.col("size") > 0) & (F.col("part") > 0) & (F.col("part") < 1)
    copies = (F.col("whole") + F.round("part")).cast("long").alias("copies")
    decided = [wanted.where(~undecided).select(
        "row", "size", "rows", "whole", F.lit(False).alias("free"),
        F.when(F.col("size") == 0, F.col("rows") * F.least(F.floor("share"), F.lit(1)))
        .otherwise(copies).cast("long").alias("copies"))]
    rest, most = wanted.where(undecided), targets.agg(F.max("n_docs")).first()[0] or 0
    while most > 1:
        most = -(-most // GROUP_SIZE)
        groups = F.ceil(F.col("units") / GROUP_SIZE)
        met = _settle(
            rest.groupBy(F.col("row.source").alias("source"), groups.alias("units"),
                         F.pmod(F.xxhash64("row", F.lit(most)), groups).alias("group"))
            .agg(F.array_sort(F.collect_list(F.struct("row", "size", "rows", "whole", "part"))).alias("items")))
        met = staged(met.select("units", "state"), "rounded")
        done = met.select(F.explode("state.done").alias("item")).select("item.*")
        decided.append(done.select("row", "size", "rows", "whole", F.lit(True).alias("free"), copies))
        rest = met.select("units", "state.open.*")
    # One document of each source is left; it takes the nearer whole number.
    decided.append(rest.select("row", "size", "rows", "whole", F.lit(True).alias("free"), copies))
    mixed = _come_closer(staged(reduce(DataFrame.unionByName, decided), "copies"), targets)
    return mixed.join(targets, F.col("row.source").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", "rows", "copies")


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often to take each document so that its source comes near its target.

    Reads ``doc_id``, ``text`` and ``source``; returns them as the struct ``row`` without the text,
    with ``size`` (words), ``source_size``, ``target`` (words of the whole source) and ``copies``,
    one row for each input row. A null source is a source of its own. Texts without words count
    nothing and are taken once if their source's target is its size or more, else not at all.
    The same input gives the same mix. An empty table gives an empty one.
    """
    mixed = staged(mix_distinct(docs, weights, max_copies), "mixed")
    columns = ["row", "size", "source_size", "target"]
    chunks = (mixed.where("rows > 1")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("rows") - 1) / CHUNK))))
              .repartition("row", "chunk"))
    first = F.col("chunk") * CHUNK
    repeated = (chunks.withColumn("place", F.explode(F.sequence(
        first, F.least(first + CHUNK, F.col("rows")) - 1)))
        .select(*columns, _share_of(F.col("place")).alias("copies")))
    return mixed.where("rows = 1").select(*columns, "copies").unionByName(repeated)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``place`` (from 0) among those of the same ``row``, counted block by block,
    so that no task holds all rows of one kind."""
    stored = staged(rows.withColumn("at", F.monotonically_increasing_id()), "repeated")
    blocks = stored.withColumn("block", F.floor(F.col("at") / CHUNK))
    earlier = Window.partitionBy("row").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.groupBy("row", "block").agg(F.count("*").alias("n")).select(
        "row", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("row", "block").orderBy("at")
    places = (blocks.select("row", "block", "at").withColumn("nth", F.row_number().over(within))
              .join(before, ["row", "block"]).select("at", (F.col("before") + F.col("nth") - 1).alias("place")))
    return stored.join(places, "at").drop("at")


def repeat_to_mix(docs: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; all columns stay."""
    times = staged(mix_distinct(docs, weights, max_copies).where("copies > 0").select("row", "rows", "copies"), "times")
    keyed = docs.select(F.struct("*").alias("doc"), _row_key().alias("key"))

    def taken(of: DataFrame) -> DataFrame:
        return keyed.join(of, F.col("key").eqNullSafe(F.col("row"))).drop("key")

    def written(rows: DataFrame, copies: Column) -> DataFrame:
        return rows.select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("copy")).select("doc.*")

    once, repeated = times.where("rows = 1"), times.where("rows > 1")
    mixed = written(taken(once), F.col("copies"))
    if repeated.isEmpty():
        return mixed
    return mixed.unionByName(written(_numbered(taken(repeated)), _share_of(F.col("place"))))


def mix_documents(spark, sf_dir: str) -> DataFrame:
    """The words each document gives to a mix of all sources at weights 5, 2 and 1."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
