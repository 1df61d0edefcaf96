"""Laws that hold for any input: trip counts and revenue agree across layers, and cleaning is
idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import raw_frame
from tripflow.operators import gold, reports
from tripflow.operators.cleaning import clean_trips
from tripflow.plans.silver import silver_from_feeds

# Trips are generated, made up for the test.
BASE = dt.datetime(2024, 6, 1)

trip = st.fixed_dictionaries({
    "start": st.integers(0, 60 * 24 * 40),
    "length": st.one_of(st.none(), st.integers(-120, 800 * 60)),
    "zone": st.one_of(st.none(), st.integers(1, 6)),
    "miles": st.one_of(st.none(), st.floats(-5, 260), st.just(float("nan"))),
    "total": st.one_of(st.none(), st.sampled_from([0.0, 2.5, -4.25, 10.75])),
})


def _yellow(spark, trips):
    rows = []
    for t in trips:
        start = BASE + dt.timedelta(minutes=t["start"])
        end = None if t["length"] is None else start + dt.timedelta(seconds=t["length"])
        rows.append({"tpep_pickup_datetime": start, "tpep_dropoff_datetime": end,
                     "PULocationID": t["zone"], "DOLocationID": 1, "trip_distance": t["miles"],
                     "fare_amount": 1.0, "tip_amount": 0.0, "total_amount": t["total"],
                     "source_file": "yellow_tripdata_2024-06.parquet"})
    return raw_frame(spark, "yellow", rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trip, min_size=0, max_size=25))
def test_layers_agree(spark, trips):
    feeds = {"yellow": _yellow(spark, trips), "green": raw_frame(spark, "green", []),
             "fhvhv": raw_frame(spark, "fhvhv", [])}
    silver = silver_from_feeds(feeds).cache()
    n, revenue = silver.agg(F.count(F.lit(1)), F.sum("total_amount")).first()
    daily = gold.daily_revenue_by_zone(silver)
    hourly = gold.hourly_demand_by_zone(silver)
    d_trips, d_rev = daily.agg(F.sum("trips"), F.sum("revenue")).first()
    assert (d_trips or 0) == n and (hourly.agg(F.sum("trips")).first()[0] or 0) == n
    assert abs((d_rev or 0) - (revenue or 0)) < 1e-9
    top = reports.revenue_by_day(daily).agg(F.sum("total_revenue")).first()[0]
    assert abs((top or 0) - (revenue or 0)) < 1e-9
    again = clean_trips(silver)
    assert silver.exceptAll(again).isEmpty() and again.exceptAll(silver).isEmpty()
    silver.unpersist()
