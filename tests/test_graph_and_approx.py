"""Graph algorithms against brute force, and approximate answers within their stated error."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.operators import approx, graph
from tripflow.plans.inputs import silver_plan


def _dense_pagerank(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = damping * p @ r + (1 - damping) / n
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_power_iteration(spark):
    # Zone 5 only receives trips, so it has no out-edges; zone 1 has a self-loop.
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (1, 1, 4.0), (2, 5, 6.0), (3, 5, 1.0),
             (4, 1, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r.zone: r.rank for r in graph.pagerank(df).collect()}
    want = _dense_pagerank(edges)
    assert set(got) == set(want)
    assert all(math.isclose(got[z], want[z], abs_tol=1e-9) for z in want)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)


def test_communities_are_two_groups(spark):
    heavy = [(a, b, 10.0) for a in (1, 2, 3) for b in (1, 2, 3) if a != b]
    heavy += [(a, b, 10.0) for a in (7, 8, 9) for b in (7, 8, 9) if a != b]
    edges = heavy + [(3, 7, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    labels = {r.zone: r.community for r in graph.flow_communities(df).collect()}
    assert labels[1] == labels[2] == labels[3]
    assert labels[7] == labels[8] == labels[9]
    assert labels[1] != labels[7]


def test_iterations_that_do_not_converge_are_errors(spark):
    df = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 5.0), (3, 2, 1.0)], "src int, dst int, weight double")
    with pytest.raises(graph.NotConvergedError):
        graph.pagerank(df, tol=0.0, max_rounds=8)


def test_approximations_within_stated_error(spark, sf_small):
    silver = silver_plan(spark, sf_small).cache()
    exact = {r.pu_location_id: r.n for r in silver.groupBy("pu_location_id")
             .agg(F.countDistinct("do_location_id").alias("n")).collect()}
    for r in approx.approx_distinct_destinations(silver).collect():
        e = exact[r.pu_location_id]
        assert abs(r.destinations - e) <= (2 if e < 40 else 0.05 * e)
    pdf = silver.select("service_type", "trip_distance").toPandas()
    for r in approx.approx_distance_quantiles(silver).collect():
        values = np.sort(pdf[pdf.service_type == r.service_type].trip_distance.to_numpy())
        n = len(values)
        for p, v in ((0.5, r.p50_miles), (0.9, r.p90_miles), (0.99, r.p99_miles)):
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
    total = silver.count()
    routes = approx.top_routes(silver).collect()
    assert len(routes) == 20
    truth = {(r.pu_location_id, r.do_location_id): r["count"] for r in silver
             .where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
             .groupBy("pu_location_id", "do_location_id").count().collect()}
    for r in routes:
        assert abs(truth[(r.pu_location_id, r.do_location_id)] - r.trips) <= 0.001 * total
    silver.unpersist()


def test_stratified_sample_is_a_sub_multiset_of_the_right_size(spark, data_root):
    silver = silver_plan(spark, data_root + "/sf0.01")
    sample = approx.stratified_sample(silver, seed=11)
    assert sample.exceptAll(silver).isEmpty()
    sizes = {r.service_type: r["count"] for r in silver.groupBy("service_type").count().collect()}
    kept = {r.service_type: r["count"] for r in sample.groupBy("service_type").count().collect()}
    for service, n in sizes.items():
        assert abs(kept.get(service, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    again = approx.stratified_sample(silver, seed=11)
    assert again.exceptAll(sample).isEmpty() and sample.exceptAll(again).isEmpty()
