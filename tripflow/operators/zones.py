"""Zone-level analytics over Silver trips.

Every aggregate groups by bounded keys (dates, hours, zones, services), so partitions reduce
their rows before the shuffle. Windows run only over already aggregated rows, one per zone and
day at most, never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import month_of_date


def od_matrix_monthly(silver: DataFrame) -> DataFrame:
    """Trips, revenue and mean minutes per month, service, pickup zone and drop-off zone."""
    return (silver.groupBy(month_of_date(F.col("pickup_date")).alias("pickup_month"),
                           "service_type", "pu_location_id", "do_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.avg("duration_min").alias("avg_duration_min")))


def top_zones_per_day(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup zones with the most revenue on each date, all services together."""
    daily = (silver.groupBy("pickup_date", "pu_location_id")
             .agg(F.sum("total_amount").alias("revenue")))
    order = Window.partitionBy("pickup_date").orderBy(F.desc("revenue"),
                                                      F.asc_nulls_last("pu_location_id"))
    return (daily.withColumn("zone_rank", F.row_number().over(order))
            .where(F.col("zone_rank") <= k)
            .select("pickup_date", "zone_rank", "pu_location_id", "revenue"))


def rolling_zone_revenue(silver: DataFrame, days: int = 7) -> DataFrame:
    """Trips and revenue of each pickup zone over the trailing ``days`` calendar days.

    One row per zone and day the zone has trips; days without trips count as zero.
    """
    daily = (silver.groupBy("pu_location_id", "pickup_date")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
             .withColumn("_day", F.unix_date(F.to_date("pickup_date"))))
    trailing = (Window.partitionBy("pu_location_id").orderBy("_day")
                .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select(
        "pickup_date", "pu_location_id",
        F.sum("trips").over(trailing).alias(f"trips_{days}d"),
        F.sum("revenue").over(trailing).alias(f"revenue_{days}d"),
    )


def zone_net_flow(silver: DataFrame) -> DataFrame:
    """Daily departures, arrivals and net inflow per zone, NULL zones left out.

    Trips are counted per date and route first; only these counts are split into the two ends.
    """
    routes = silver.groupBy("pickup_date", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("n"))
    ends = routes.select("pickup_date", F.explode(F.array(
        F.struct(F.col("pu_location_id").alias("zone"), F.col("n").alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("do_location_id").alias("zone"), F.lit(0).alias("dep"), F.col("n").alias("arr")),
    )).alias("e")).select("pickup_date", "e.*").where(F.col("zone").isNotNull())
    return (ends.groupBy("pickup_date", "zone")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("net_inflow", F.col("arrivals") - F.col("departures")))


def peak_trips_under_way(silver: DataFrame) -> DataFrame:
    """The most trips under way at once per service and date, and the first instant of that.

    A trip counts from its pickup up to, but not including, its drop-off, on each date it touches.
    Starts and ends are netted per instant first, so a day's running sum has at most one row for each
    instant, however many trips there are.
    """
    trips = silver.where(F.col("pickup_datetime") < F.col("dropoff_datetime")).select(
        "service_type", F.col("pickup_datetime").alias("start"), F.col("dropoff_datetime").alias("end"))
    last = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    days = trips.select("*", F.explode(F.sequence(F.to_date("start"), last)).alias("day"))
    midnight = F.col("day").cast("timestamp")
    changes = days.select("service_type", "day", F.explode(F.array(
        F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c")).select(
        "service_type", "day", "c.*").where(F.to_date("at") == F.col("day"))
    net = changes.groupBy("service_type", "day", "at").agg(F.sum("change").alias("change"))
    so_far = (Window.partitionBy("service_type", "day").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = net.select("service_type", "day", "at", F.sum("change").over(so_far).alias("n"))
    return (running.groupBy("service_type", "day")
            .agg(F.max("n").alias("peak_trips"), F.min_by("at", F.struct(-F.col("n"), F.col("at"))).alias("peak_at"))
            .select("service_type", F.date_format("day", "yyyy-MM-dd").alias("date"), "peak_trips", "peak_at"))


def peak_hour_by_zone(hourly: DataFrame) -> DataFrame:
    """The busiest hour of day of each pickup zone, ties to the earliest hour.

    The peak is a maximum over (trips, -hour) pairs, so it is an ordinary aggregate.
    """
    per_hour = hourly.groupBy("pu_location_id", "pickup_hour").agg(F.sum("trips").alias("trips"))
    best = F.max(F.struct(F.col("trips"), (-F.col("pickup_hour")).alias("neg_hour")))
    return (per_hour.groupBy("pu_location_id")
            .agg(best.alias("_best"), F.sum("trips").alias("total_trips"))
            .select("pu_location_id",
                    (-F.col("_best.neg_hour")).cast("int").alias("peak_hour"),
                    F.col("_best.trips").cast("bigint").alias("peak_trips"),
                    F.col("total_trips").cast("bigint").alias("total_trips")))
