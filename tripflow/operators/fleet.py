"""How many vehicles a day's trips need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Zone ids that stand for an unknown place.
UNKNOWN_ZONES = (264, 265)


def minimum_fleet(silver: DataFrame, wait_minutes: int = 30) -> DataFrame:
    """The fewest vehicles that can have driven each service's trips of each pickup date.

    A vehicle goes on where it dropped off, within ``wait_minutes``. Every trip that follows another one
    saves a vehicle, and handing each pickup the longest-waiting vehicle that may still take it saves the
    most. ``ready`` and ``expired`` count drop-offs before a pickup, and those too long before it, so a
    zone's day passes as one short list of pickup seconds, however many trips it has.
    """
    day = ["service_type", "pickup_date"]

    def stops(zone: str, time: str, picked: int) -> DataFrame:
        return silver.where(F.col(zone).isNotNull() & ~F.col(zone).isin(*UNKNOWN_ZONES)).select(
            *day, F.col(zone).alias("zone"), F.unix_micros(time).alias("at"),
            F.lit(picked).alias("picked"), F.lit(1 - picked).alias("dropped"))

    counted = (stops("pu_location_id", "pickup_datetime", 1).unionByName(stops("do_location_id", "dropoff_datetime", 0))
               .groupBy(*day, "zone", "at").agg(F.sum("picked").alias("picked"), F.sum("dropped").alias("dropped")))
    in_time = Window.partitionBy(*day, "zone").orderBy("at")

    def dropped_before(micros: int) -> Column:
        earlier = in_time.rangeBetween(Window.unboundedPreceding, -micros - 1)
        return F.coalesce(F.sum("dropped").over(earlier), F.lit(0))

    pickups = (counted.withColumn("ready", dropped_before(0))
               .withColumn("expired", dropped_before(wait_minutes * 60_000_000)).where("picked > 0")
               .groupBy(*day, "zone").agg(F.array_sort(F.collect_list(
                   F.struct("at", "picked", "ready", "expired"))).alias("pickups")))

    def serve(state: Column, now: Column) -> Column:
        gone = F.greatest(state["gone"], now["expired"])  # vehicles taken or expired so far
        taken = F.least(now["picked"], now["ready"] - gone)
        return F.struct((gone + taken).alias("gone"), (state["saved"] + taken).alias("saved"))

    none = F.struct(F.lit(0).cast("long").alias("gone"), F.lit(0).cast("long").alias("saved"))
    saved = (pickups.select(*day, F.aggregate("pickups", none, serve)["saved"].alias("saved"))
             .groupBy(*day).agg(F.sum("saved").alias("saved")))
    trips = silver.groupBy(*day).agg(F.count("*").alias("trips"))
    return trips.join(saved, day, "left").select(
        *day, "trips", (F.col("trips") - F.coalesce("saved", F.lit(0))).alias("vehicles"))
