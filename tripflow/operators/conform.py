"""Conform each feed to the nine common trip columns and stack the feeds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import Feed
from tripflow.functions import zero_if_null


def conform(df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """One row per raw row, nothing filtered; money defaults to 0.0 when missing.

    Times are cast from wall-clock values to timestamps in the session zone (UTC for the jobs),
    zones to int (bigint if the feed stores them so) and distance to double, using lenient casts so a
    bad value becomes NULL.
    Columns named in ``keep`` ride along after the common ones.
    """
    zones = {name: kind if kind == "bigint" else "int" for name, kind in df.select(feed.pu_zone, feed.do_zone).dtypes}
    return df.select(
        F.col(feed.pickup).try_cast("timestamp").alias("pickup_datetime"),
        F.col(feed.dropoff).try_cast("timestamp").alias("dropoff_datetime"),
        F.col(feed.pu_zone).try_cast(zones[feed.pu_zone]).alias("pu_location_id"),
        F.col(feed.do_zone).try_cast(zones[feed.do_zone]).alias("do_location_id"),
        F.col(feed.distance).try_cast("double").alias("trip_distance"),
        zero_if_null(F.col(feed.fare)).alias("fare_amount"),
        zero_if_null(F.col(feed.tip)).alias("tip_amount"),
        zero_if_null(feed.total()).alias("total_amount"),
        F.lit(feed.service).alias("service_type"),
        *keep,
    )


def union_services(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack conformed feeds by column name, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
