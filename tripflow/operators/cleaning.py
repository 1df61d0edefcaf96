"""The Silver cleaning rules, the derived trip columns, and the rows the rules drop.

A trip is kept when both times are present, its distance lies in [0, 200] miles (NULL and NaN
fail), it does not end before it starts (at full precision) and its whole-second duration lies
in [0, 600] minutes. NULL zones, negative money, repeated trips and stray dates are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import pickup_date, pickup_hour, whole_second_minutes

MAX_DISTANCE_MILES = 200.0
MAX_DURATION_MIN = 600.0

# Reasons for dropping a trip, in the order the rules are checked.
REJECT_REASONS = ("missing_time", "bad_distance", "ends_before_start", "bad_duration")

_COMMON = schemas.COMMON_TRIPS.fieldNames()


def _duration() -> Column:
    return whole_second_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def _rules(max_distance: float, max_minutes: float) -> list[tuple[str, Column]]:
    """Each rule as the condition a kept trip satisfies; NULL counts as failing."""
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return [
        ("missing_time", pickup.isNotNull() & dropoff.isNotNull()),
        # NaN sorts above every number, so it fails the upper bound.
        ("bad_distance", F.col("trip_distance").between(0.0, max_distance)),
        ("ends_before_start", dropoff >= pickup),
        ("bad_duration", _duration().between(0.0, max_minutes)),
    ]


def reject_reason(max_distance: float = MAX_DISTANCE_MILES,
                  max_minutes: float = MAX_DURATION_MIN) -> Column:
    """The first rule a trip fails, or NULL when it passes them all."""
    expr = None
    for name, passes in _rules(max_distance, max_minutes):
        failed = ~F.coalesce(passes, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def with_trip_fields(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add duration_min, pickup_date and pickup_hour to common trip columns."""
    return df.select(
        *_COMMON,
        *keep,
        _duration().alias("duration_min"),
        pickup_date(F.col("pickup_datetime")).alias("pickup_date"),
        pickup_hour(F.col("pickup_datetime")).alias("pickup_hour"),
    )


def clean_trips(df: DataFrame, max_distance: float = MAX_DISTANCE_MILES,
                max_minutes: float = MAX_DURATION_MIN, keep: Sequence[str] = ()) -> DataFrame:
    """Silver rows: the common trip rows that pass every rule, with the derived columns.

    The rules are plain predicates, so the simple ones reach the Parquet scans of each feed.
    Applying it to its own output changes nothing. Columns named in ``keep`` ride along.
    """
    kept = df.select(*_COMMON, *keep)
    for _, passes in _rules(max_distance, max_minutes):
        kept = kept.where(passes)
    return with_trip_fields(kept, keep)


def rejected_trips(df: DataFrame, max_distance: float = MAX_DISTANCE_MILES,
                   max_minutes: float = MAX_DURATION_MIN, keep: Sequence[str] = ()) -> DataFrame:
    """The common trip rows the rules drop, each with the first rule it fails."""
    reason = reject_reason(max_distance, max_minutes)
    return (df.select(*_COMMON, *keep, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
