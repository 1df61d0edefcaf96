"""Analytics over single raw feeds: app rides (fhvhv), other for-hire bases (fhv) and taxis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import file_month, file_year


def fhvhv_wait_times(fhvhv: DataFrame) -> DataFrame:
    """Wait from request to pickup, in minutes, per pickup zone and hour of pickup."""
    request, pickup = F.col("request_datetime"), F.col("pickup_datetime")
    waits = (fhvhv.where(request.isNotNull() & pickup.isNotNull() & (pickup >= request))
             .select(F.col("PULocationID").alias("pu_location_id"),
                     F.hour(pickup).alias("pickup_hour"),
                     (F.timestamp_diff("MICROSECOND", request, pickup) / 60e6).alias("wait")))
    return (waits.groupBy("pu_location_id", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("wait").alias("avg_wait_min"),
                 F.max("wait").alias("max_wait_min")))


def fhvhv_license_share(fhvhv: DataFrame) -> DataFrame:
    """Each licence's share of the day's app rides.

    The day total is a window over the per-licence counts of one date: a handful of rows.
    """
    per_licence = (fhvhv.groupBy(F.date_format("pickup_datetime", "yyyy-MM-dd").alias("pickup_date"),
                                 "hvfhs_license_num")
                   .agg(F.count(F.lit(1)).alias("trips")))
    day = Window.partitionBy("pickup_date")
    return per_licence.withColumn("share", F.col("trips") / F.sum("trips").over(day))


def fhvhv_driver_pay_share(fhvhv: DataFrame) -> DataFrame:
    """Share of passenger fares paid to drivers, per pickup month and licence, paid rides only."""
    paid = fhvhv.where(F.col("base_passenger_fare") > 0)
    return (paid.groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month"),
                         "hvfhs_license_num")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("base_passenger_fare").alias("fares"),
                 F.sum("driver_pay").alias("driver_pay"))
            .withColumn("pay_share", F.col("driver_pay") / F.col("fares")))


def shared_ride_match_rate(fhvhv: DataFrame) -> DataFrame:
    """Daily shared-ride requests, how many were matched, and the rate (NULL without requests)."""
    requested = F.col("shared_request_flag") == "Y"
    matched = requested & (F.col("shared_match_flag") == "Y")
    return (fhvhv.groupBy(F.date_format("pickup_datetime", "yyyy-MM-dd").alias("pickup_date"))
            .agg(F.count(F.when(requested, 1)).alias("shared_requests"),
                 F.count(F.when(matched, 1)).alias("shared_matches"))
            .withColumn("match_rate", F.when(F.col("shared_requests") > 0,
                                             F.col("shared_matches") / F.col("shared_requests"))))


def accessible_ride_match_rate(fhvhv: DataFrame) -> DataFrame:
    """Daily wheelchair-accessible vehicle requests per licence, how many got such a vehicle, and
    the rate (NULL without requests). Flags compare exactly; blank counts as not 'Y'."""
    requested = F.col("wav_request_flag") == "Y"
    matched = requested & (F.col("wav_match_flag") == "Y")
    return (fhvhv.groupBy(F.date_format("pickup_datetime", "yyyy-MM-dd").alias("pickup_date"),
                          "hvfhs_license_num")
            .agg(F.count(F.when(requested, 1)).alias("wav_requests"),
                 F.count(F.when(matched, 1)).alias("wav_matches"))
            .withColumn("match_rate", F.when(F.col("wav_requests") > 0,
                                             F.col("wav_matches") / F.col("wav_requests"))))


def recorded_time_gap(fhvhv: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """How far the app-recorded trip time strays from the pickup and drop-off timestamps, per
    licence and pickup month, over rides with both timestamps."""
    timed = fhvhv.where(F.col("dropoff_datetime").isNotNull())
    gap = F.abs(F.col("trip_time")
                - F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")))
    return (timed.groupBy("hvfhs_license_num",
                          F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(gap).alias("avg_gap_seconds"),
                 F.max(gap).alias("max_gap_seconds"),
                 F.count(F.when(gap > tolerance_seconds, 1)).alias("trips_off_by_more")))


def fhv_base_activity(fhv: DataFrame) -> DataFrame:
    """Monthly trips per dispatching base, with how many carry a pickup zone and drop-off time.

    Base numbers are compared without surrounding blanks and case; the month is the file's.
    """
    return (fhv.groupBy(F.upper(F.trim(F.col("dispatching_base_num"))).alias("base_num"),
                        file_year(F.col("source_file")).alias("year"),
                        file_month(F.col("source_file")).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count("PUlocationID").alias("with_pickup_zone"),
                 F.count("dropOff_datetime").alias("with_dropoff_time")))


def tip_rate_by_payment_type(taxis: dict[str, DataFrame]) -> DataFrame:
    """Tipping per service and payment type over fared trips: tipped share and tips per fare."""
    frames = []
    for service, df in taxis.items():
        fared = df.where(F.col("fare_amount") > 0)
        frames.append(fared.select(F.lit(service).alias("service_type"), "payment_type",
                                   "fare_amount", F.coalesce("tip_amount", F.lit(0.0)).alias("tip")))
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    return (stacked.groupBy("service_type", "payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count(F.when(F.col("tip") > 0, 1)).alias("tipped_trips"),
                 (F.sum("tip") / F.sum("fare_amount")).alias("tip_rate")))
