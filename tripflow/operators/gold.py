"""The two Gold aggregates over Silver trips.

Both group by low-cardinality keys (dates, zones, services), so Spark aggregates each partition
before the shuffle and a hot pickup zone costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_revenue_by_zone(silver: DataFrame) -> DataFrame:
    """Trips, revenue, mean miles and mean minutes per pickup date, pickup zone and service."""
    return (silver.groupBy("pickup_date", "pu_location_id", "service_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_miles"),
                 F.avg("duration_min").alias("avg_duration_min")))


def hourly_demand_by_zone(silver: DataFrame) -> DataFrame:
    """Trips per pickup date, hour, pickup zone and service; hours without trips have no row."""
    return (silver.groupBy("pickup_date", "pickup_hour", "pu_location_id", "service_type")
            .agg(F.count(F.lit(1)).alias("trips")))


def hourly_sums(silver: DataFrame) -> DataFrame:
    """Counts and sums per pickup date, hour, zone and service, from which both Gold tables follow."""
    return (silver.groupBy("pickup_date", "pickup_hour", "pu_location_id", "service_type")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.sum("trip_distance").alias("miles"), F.sum("duration_min").alias("minutes")))


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """``daily_revenue_by_zone`` from ``hourly_sums``."""
    trips = F.sum("trips")
    return (sums.groupBy("pickup_date", "pu_location_id", "service_type")
            .agg(trips.alias("trips"), F.sum("revenue").alias("revenue"), (F.sum("miles") / trips).alias("avg_miles"),
                 (F.sum("minutes") / trips).alias("avg_duration_min")))


def hourly_from_sums(sums: DataFrame) -> DataFrame:
    """``hourly_demand_by_zone`` from ``hourly_sums``."""
    return sums.select("pickup_date", "pickup_hour", "pu_location_id", "service_type", "trips")


GOLD_FROM_SUMS = {
    "daily_revenue_by_zone": daily_from_sums,
    "hourly_demand_by_zone": hourly_from_sums,
}
GOLD_BUILDERS = {
    "daily_revenue_by_zone": daily_revenue_by_zone,
    "hourly_demand_by_zone": hourly_demand_by_zone,
}
