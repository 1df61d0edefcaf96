"""Flag trips whose fare is implausible for their distance and time.

A trip's length is its miles plus its minutes, brought to miles by the service's average pace, plus
one mile for the flag drop. Fares per length are compared with the quartiles of the service, so one
absurd fare is found at any distance, however rare. The quartiles come from mergeable sketches; there
is one row of them for each service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Interquartile ranges beyond the quartiles at which a fare is implausible.
FENCE = 3.0
#: The least range, as a share of the median, for services whose fares hardly differ.
LEAST_SPREAD = 0.1


def fare_anomaly_flags(silver: DataFrame, fence: float = FENCE) -> DataFrame:
    """Silver trips with a ``reason`` for each implausible fare, and the fare expected of them."""
    pace = (silver.groupBy("service_type").agg((F.sum("trip_distance") / F.sum("duration_min")).alias("pace"))
            .select("service_type", F.coalesce("pace", F.lit(0.0)).alias("pace")))
    trips = silver.join(F.broadcast(pace), "service_type").withColumn(
        "length", 1 + F.col("trip_distance") + F.col("duration_min") * F.col("pace"))
    fare = F.col("fare_amount")
    q = F.percentile_approx(fare / F.col("length"), [0.25, 0.5, 0.75], 1000)
    spread = F.greatest(F.col("q")[2] - F.col("q")[0], F.col("q")[1] * LEAST_SPREAD)
    usual = (trips.where(fare > 0).groupBy("service_type").agg(q.alias("q"))
             .select("service_type", F.col("q")[1].alias("median_rate"),
                     F.greatest(F.col("q")[0] - fence * spread, F.lit(0.0)).alias("low_rate"),
                     (F.col("q")[2] + fence * spread).alias("high_rate")))
    judged = trips.join(F.broadcast(usual), "service_type", "left").select(
        "*", *[(F.col(f"{name}_rate") * F.col("length")).alias(column) for name, column in
               (("median", "expected_fare"), ("low", "expected_low"), ("high", "expected_high"))])
    reason = (F.when(fare < 0, F.lit("negative_fare"))
              .when((fare > 0) & (F.col("trip_distance") == 0) & (F.col("duration_min") == 0),
                    F.lit("fare_without_trip"))
              .when(fare > F.col("expected_high"), F.lit("fare_too_high"))
              .when((fare > 0) & (fare < F.col("expected_low")), F.lit("fare_too_low")))
    return (judged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("service_type", "pickup_datetime", "pu_location_id", "do_location_id",
                    "trip_distance", "duration_min", "fare_amount", "expected_fare", "expected_low",
                    "expected_high", "reason"))
