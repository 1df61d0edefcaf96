"""Roll-ups of trips and revenue across time, zones and services."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import file_month, file_year, month_of_date


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Trips and revenue per service, month and zone, rolled up to service and month, service,
    and a grand total; ``grouping_level`` counts the grouping columns kept (3 down to 0).

    A NULL zone stays a group of its own at level 3: the level tells it from a rolled-up row. Trips
    are summed up at the finest level first, so the roll-up multiplies few rows.
    """
    finest = (silver.groupBy("service_type", month_of_date(F.col("pickup_date")).alias("pickup_month"),
                             "pu_location_id")
              .agg(F.count(F.lit(1)).alias("_trips"), F.sum("total_amount").alias("_revenue")))
    rolled = (finest.rollup("service_type", "pickup_month", "pu_location_id")
              .agg(F.sum("_trips").alias("trips"), F.sum("_revenue").alias("revenue"),
                   F.grouping_id().alias("_gid")))
    # grouping_id sets one bit per rolled-up column.
    level = F.lit(3) - F.bit_count(F.col("_gid"))
    return rolled.select(level.cast("int").alias("grouping_level"), "service_type",
                         "pickup_month", "pu_location_id", "trips", "revenue")


def revenue_restatement(silver: DataFrame) -> DataFrame:
    """What each month's files added to a pickup month's trips and revenue, and the totals so far.

    ``silver`` carries ``source_file``. Files without a month in their name (re-sent ones) have a NULL
    ``file_month`` and count as the last to arrive.
    """
    name = F.col("source_file")
    brought = (silver.groupBy("service_type", month_of_date(F.col("pickup_date")).alias("pickup_month"),
                              F.when(file_year(name).isNotNull(), F.concat_ws("-", file_year(name), file_month(name)))
                              .alias("file_month"))
               .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))
    to_date = (Window.partitionBy("service_type", "pickup_month").orderBy(F.col("file_month").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return brought.select("*", F.sum("trips").over(to_date).alias("trips_to_date"),
                          F.sum("revenue").over(to_date).alias("revenue_to_date"))


def monthly_zone_summary(daily: DataFrame) -> DataFrame:
    """The daily Gold table rolled up to months; means are weighted by trips so they equal the
    plain means over the underlying trips."""
    return (daily.groupBy(month_of_date(F.col("pickup_date")).alias("pickup_month"),
                          "pu_location_id", "service_type")
            .agg(F.sum("trips").cast("bigint").alias("trips"),
                 F.sum("revenue").alias("revenue"),
                 (F.sum(F.col("avg_miles") * F.col("trips")) / F.sum("trips")).alias("avg_miles"),
                 (F.sum(F.col("avg_duration_min") * F.col("trips")) / F.sum("trips"))
                 .alias("avg_duration_min")))


def revenue_day_over_day(by_day: DataFrame) -> DataFrame:
    """Each date's revenue per service beside the previous calendar day's, with the change.

    The previous day is found by an equi-join on (service, date - 1) of the small daily report,
    so a gap in the dates gives NULL rather than an earlier day.
    """
    current = by_day.select("pickup_date", "service_type", "total_revenue")
    previous = by_day.select(
        F.date_format(F.date_add(F.to_date("pickup_date"), 1), "yyyy-MM-dd").alias("pickup_date"),
        "service_type", F.col("total_revenue").alias("prev_revenue"))
    return (current.join(previous, on=["pickup_date", "service_type"], how="left")
            .withColumn("change", F.col("total_revenue") - F.col("prev_revenue")))


def speed_by_hour(silver: DataFrame) -> DataFrame:
    """Average speed per service and hour as total miles over total hours, moving trips only."""
    moving = silver.where(F.col("duration_min") > 0)
    return (moving.groupBy("service_type", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum("trip_distance") / (F.sum("duration_min") / 60.0)).alias("avg_mph")))
