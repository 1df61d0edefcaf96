"""Hourly pickup forecasts per zone from past Silver trips.

The forecast for a future hour is the zone's average pickups in that weekday and hour over the four
weeks before the forecast starts; hours without trips count as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_WEEKS = 4


def hourly_demand_forecast(hourly: DataFrame, start: str, horizon_days: int = 14) -> DataFrame:
    """Forecast pickups of every zone for each hour of the ``horizon_days`` from ``start`` on.

    ``start`` is a 'yyyy-MM-dd' date. Every zone that ``hourly`` ever names has a row for each hour.
    """
    first = F.to_date(F.lit(start))
    date = F.to_date("pickup_date")
    weekday = F.dayofweek(date)
    history = hourly.where((date >= F.date_sub(first, 7 * HISTORY_WEEKS)) & (date < first))
    profile = (history.groupBy("pu_location_id", weekday.alias("weekday"), "pickup_hour")
               .agg((F.sum("trips") / HISTORY_WEEKS).alias("average")))
    slots = (hourly.select("pu_location_id").distinct()
             .select("pu_location_id", F.explode(F.sequence(first, F.date_add(first, horizon_days - 1))).alias("day"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour")))
    same = (slots.pu_location_id.eqNullSafe(profile.pu_location_id)
            & (F.dayofweek(slots.day) == profile.weekday) & (slots.pickup_hour == profile.pickup_hour))
    return slots.join(profile, same, "left").select(
        slots.pu_location_id, F.date_format(slots.day, "yyyy-MM-dd").alias("forecast_date"),
        slots.pickup_hour, F.coalesce(profile.average, F.lit(0.0)).alias("predicted_trips"))
