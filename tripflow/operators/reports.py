"""Reports served from the Gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def revenue_by_day(daily: DataFrame) -> DataFrame:
    """Revenue per pickup date and service, ordered by date then service."""
    return (daily.groupBy("pickup_date", "service_type")
            .agg(F.sum("revenue").alias("total_revenue"))
            .orderBy(F.asc_nulls_last("pickup_date"), F.asc_nulls_last("service_type")))


def demand_by_hour(hourly: DataFrame) -> DataFrame:
    """Trips per hour of day and service over all dates: a sum of counts, ordered by hour."""
    return (hourly.groupBy("pickup_hour", "service_type")
            .agg(F.sum("trips").cast("bigint").alias("total_trips"))
            .orderBy(F.asc_nulls_last("pickup_hour"), F.asc_nulls_last("service_type")))


def top_zones_by_revenue(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the most revenue; ties go to the lower zone, NULL last.

    The limit next to the sort becomes a top-k on each partition, never a full sort.
    """
    return (daily.groupBy("pu_location_id")
            .agg(F.sum("revenue").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("pu_location_id"))
            .limit(k))
