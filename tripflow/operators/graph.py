"""The zone trip-flow graph: weighted PageRank and communities by modularity.

Nodes are zones and edges are routes, so the graph is bounded by the number of zones however
many trips there are. Both algorithms iterate as DataFrame joins and aggregates; several rounds run
as one job, whose result is checkpointed, so a lost executor recomputes at most that job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import checkpoint_dir


def zone_flow_edges(silver: DataFrame) -> DataFrame:
    """Directed edges pu -> do weighted by trips with both zones known; self-loops kept."""
    known = silver.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    return (known.groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("zone"))
            .union(edges.select(F.col("dst").alias("zone"))).distinct())


class NotConvergedError(RuntimeError):
    """An iteration still changed its result after the allowed number of rounds."""


#: Takes the rank of nodes without out-edges and passes it on to all; zones have positive numbers.
_HUB = -1
_ROWS_PER_TASK = 1_000_000


def _stored(df: DataFrame, rows: int, key: str) -> DataFrame:
    """Checkpoint ``df`` in as few partitions by ``key`` as its size asks for."""
    return df.repartition(max(1, -(-rows // _ROWS_PER_TASK)), key).checkpoint()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 500,
             rounds_per_job: int = 8) -> DataFrame:
    """PageRank where a node passes rank to successors in proportion to edge weight, nodes
    without out-edges spread theirs evenly over all nodes, and teleport is uniform.

    Ranks sum to 1. Raises NotConvergedError if they still change by more than ``tol`` after
    ``max_rounds``.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    nodes = graph_nodes(edges).checkpoint()
    n = max(1, nodes.count())
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    share = damping * F.col("weight") / F.col("out_weight")
    ends = nodes.join(out_weight, F.col("zone") == F.col("src"), "left_anti")
    passed = (edges.join(out_weight, "src").select("src", "dst", share.alias("share"))
              .union(ends.select("zone", F.lit(_HUB), F.lit(1.0)))
              .union(nodes.select(F.lit(_HUB), "zone", F.lit(damping / n))))
    passed = _stored(passed, edges.count() + 2 * n, "dst")
    places = _stored(nodes.select("zone", F.lit((1 - damping) / n).alias("teleport"))
                     .union(nodes.limit(1).select(F.lit(_HUB), F.lit(0.0))), n, "zone")
    ranks = places.select("zone", F.when(F.col("zone") == _HUB, 0.0).otherwise(1.0 / n).alias("rank"))
    for _ in range(0, max_rounds, rounds_per_job):
        before = ranks.withColumnRenamed("rank", "old")
        for _ in range(rounds_per_job):
            incoming = (passed.join(F.broadcast(ranks.withColumnRenamed("zone", "src")), "src")
                        .groupBy(F.col("dst").alias("zone")).agg(F.sum(F.col("share") * F.col("rank")).alias("in")))
            ranks = places.join(incoming, "zone", "left").select(
                "zone", (F.col("teleport") + F.coalesce("in", F.lit(0.0))).alias("rank"))
        ranks = ranks.checkpoint()
        change = ranks.join(before, "zone").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        if change is None or change < tol:
            return ranks.where(F.col("zone") != _HUB).select(F.col("zone").cast("int").alias("zone"), "rank")
    raise NotConvergedError(f"ranks still change by {change} after {max_rounds} rounds")


def modularity(routes: DataFrame, labels: DataFrame) -> float:
    """How much more trip weight stays inside communities than the sizes of zones would bring.

    ``routes`` has each edge in both directions; ``labels`` has ``zone``, ``label`` and ``size``, the
    weight of a zone's routes.
    """
    ends = (routes.join(labels.select(F.col("zone").alias("src"), F.col("label").alias("from")), "src")
            .join(labels.select(F.col("zone").alias("dst"), F.col("label").alias("to")), "dst"))
    inside = ends.groupBy("from").agg(F.sum(F.when(F.col("from") == F.col("to"), F.col("weight"))).alias("inside"))
    held = labels.groupBy("label").agg(F.sum("size").alias("held"))
    inside, squares, total = held.join(inside, F.col("from") == F.col("label"), "left").agg(
        F.sum("inside"), F.sum(F.col("held") * F.col("held")), F.sum("held")).first()
    return (inside or 0.0) / total - squares / total ** 2 if total else 0.0


def flow_communities(edges: DataFrame, least_gain: float = 0.001, max_cycles: int = 50) -> DataFrame:
    """Communities of zones that trade more trips than their sizes lead to expect.

    The two halves of the zones take turns. A zone moves to the community that holds the most of its
    trips beyond what the sizes of zone and community bring. Cycles go on until two
    in a row fail to raise modularity by ``least_gain``; the best labels are returned. Raises NotConvergedError if it still grows after ``max_cycles``.
    """
    checkpoint_dir(edges.sparkSession)
    both = (edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")).checkpoint())
    both = _stored(both, both.count(), "src")
    labels = both.groupBy(F.col("src").alias("zone")).agg(F.sum("weight").alias("size")).select(
        "zone", F.col("zone").alias("label"), "size").checkpoint()
    total = labels.agg(F.sum("size")).first()[0] or 1.0
    best, idle = (modularity(both, labels), labels), 0
    for cycle in range(max_cycles):
        for half in range(2):
            held = labels.groupBy("label").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
            traded = (both.where("src != dst")
                      .join(F.broadcast(labels.select(F.col("zone").alias("dst"), "label")), "dst")
                      .groupBy(F.col("src").alias("zone"), "label").agg(F.sum("weight").alias("traded")))
            options = traded.unionByName(labels.select("zone", "label", F.lit(0.0).alias("traded")))
            here = labels.select("zone", "size", F.col("label").alias("now"))
            # A zone doesn't count towards the size of the community that it may stay in.
            others = F.col("held") - F.when(F.col("label") == F.col("now"), F.col("size")).otherwise(0.0)
            gain = F.col("traded") - F.col("size") * others / total
            # Of two single zones only one may join the other, or they would swap places for ever.
            allowed = (F.col("n") > 1) | (F.col("label") <= F.col("now"))
            chosen = (options.join(F.broadcast(held), "label").join(F.broadcast(here), "zone").where(allowed)
                      .groupBy("zone", "now", "size")
                      .agg(F.max_by("label", F.struct(gain, -F.col("label"))).alias("next")))
            turn = F.pmod(F.xxhash64("zone", F.lit(cycle)), F.lit(2)) == half
            labels = chosen.select("zone", F.when(turn, F.col("next")).otherwise(F.col("now")).alias("label"),
                                   "size").checkpoint()
        score = modularity(both, labels)
        idle = idle + 1 if score < best[0] + least_gain else 0
        if idle == 2:
            return best[1].select(F.col("zone").cast("int").alias("zone"), F.col("label").cast("int").alias("community"))
        best = max(best, (score, labels), key=lambda found: found[0])
    raise NotConvergedError(f"modularity still grows after {max_cycles} cycles")
