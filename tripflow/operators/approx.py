"""Approximate aggregates and sampling over Silver trips.

The sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles) merge
per-partition summaries, so their memory does not grow with the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_destinations(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of different drop-off zones reached from each pickup zone."""
    return (silver.groupBy("pu_location_id")
            .agg(F.approx_count_distinct("do_location_id", rsd=rsd).alias("destinations")))


def approx_distance_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip distance per service.

    The rank error is at most 1/accuracy of the service's trips.
    """
    q = F.percentile_approx("trip_distance", list(QUANTILES), accuracy).alias("q")
    return (silver.groupBy("service_type").agg(q)
            .select("service_type", F.col("q")[0].alias("p50_miles"),
                    F.col("q")[1].alias("p90_miles"), F.col("q")[2].alias("p99_miles")))


def top_routes(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup zone, drop-off zone) routes with non-NULL zones.

    Routes are pairs of zone ids, so there are at most zones squared of them however many trips
    there are; counting them exactly costs one partially aggregated shuffle of that many rows.
    """
    routes = silver.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    return (routes.groupBy("pu_location_id", "do_location_id")
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.desc("trips"), "pu_location_id", "do_location_id")
            .limit(k))


def stratified_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 20240601,
                      strata=("yellow", "green", "fhvhv")) -> DataFrame:
    """Each row kept independently with probability ``fraction`` within its service."""
    return silver.sampleBy("service_type", {s: fraction for s in strata}, seed)
