"""The three reports over the Gold tables: from raw trips, or all at once from registered Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import reports
from tripflow.plans import sql
from tripflow.plans.catalog import GOLD_DATABASE, read_registered, registered_run
from tripflow.plans.gold import gold_plan


def revenue_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Revenue per pickup date and service, ordered by date."""
    return reports.revenue_by_day(gold_plan(spark, input_dir, "daily_revenue_by_zone"))


def demand_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trips per hour of day and service over all dates, ordered by hour."""
    return reports.demand_by_hour(gold_plan(spark, input_dir, "hourly_demand_by_zone"))


def top_zones_by_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten pickup zones with the highest revenue over all dates and services."""
    return reports.top_zones_by_revenue(gold_plan(spark, input_dir, "daily_revenue_by_zone"))


def dashboard(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """All three reports in one table, told apart by ``report``."""
    columns = {"pickup_date": "string", "pickup_hour": "int", "pu_location_id": "int", "service_type": "string"}

    def as_rows(name: str, report: DataFrame, value: str) -> DataFrame:
        return report.select(F.lit(name).alias("report"), *[
            (F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()],
            F.col(value).cast("double").alias("value"))

    return (as_rows("revenue_by_day", reports.revenue_by_day(daily), "total_revenue")
            .unionByName(as_rows("demand_by_hour", reports.demand_by_hour(hourly), "total_trips"))
            .unionByName(as_rows("top_zones_by_revenue", reports.top_zones_by_revenue(daily), "total_revenue")))


def registered_dashboard(spark: SparkSession, database: str = GOLD_DATABASE) -> DataFrame:
    """The dashboard from the Gold tables registered in ``database``; no other layer is needed."""
    return dashboard(read_registered(spark, "daily_revenue_by_zone", database),
                     read_registered(spark, "hourly_demand_by_zone", database))


def gold_dashboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """The three reports of the registered Gold tables once these are built."""
    return registered_dashboard(spark, registered_run(spark, input_dir))


REVENUE_BY_DAY_SQL = sql.with_gold("""
SELECT pickup_date, service_type, sum(revenue) AS total_revenue
FROM daily_revenue_by_zone GROUP BY pickup_date, service_type
ORDER BY pickup_date, service_type
""")
DEMAND_BY_HOUR_SQL = sql.with_gold("""
SELECT pickup_hour, service_type, CAST(sum(trips) AS BIGINT) AS total_trips
FROM hourly_demand_by_zone GROUP BY pickup_hour, service_type
ORDER BY pickup_hour, service_type
""")
TOP_ZONES_BY_REVENUE_SQL = sql.with_gold("""
SELECT pu_location_id, sum(revenue) AS total_revenue
FROM daily_revenue_by_zone GROUP BY pu_location_id
ORDER BY total_revenue DESC, pu_location_id ASC NULLS LAST LIMIT 10
""")
GOLD_DASHBOARD_SQL = f"""
SELECT 'revenue_by_day' AS report, pickup_date, CAST(NULL AS INTEGER) AS pickup_hour,
       CAST(NULL AS INTEGER) AS pu_location_id, service_type, total_revenue AS value
FROM ({REVENUE_BY_DAY_SQL})
UNION ALL
SELECT 'demand_by_hour', NULL, pickup_hour, NULL, service_type, CAST(total_trips AS DOUBLE)
FROM ({DEMAND_BY_HOUR_SQL})
UNION ALL
SELECT 'top_zones_by_revenue', NULL, NULL, pu_location_id, NULL, total_revenue
FROM ({TOP_ZONES_BY_REVENUE_SQL})
"""
