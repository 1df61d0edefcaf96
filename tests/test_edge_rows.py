"""Hand-written trips that pin every cleaning bound, the fee-sum rule and whole-second
durations."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.builders import raw_frame, ts
from tests.helpers import assert_same_rows
from tripflow.operators import gold, reports
from tripflow.operators.cleaning import rejected_trips
from tripflow.plans.silver import silver_from_feeds

# Made-up trips for the test, one per rule and bound.
# id, service, pickup, dropoff, pu_zone, miles, fare, tip, total, congestion,
# kept, expected seconds, expected total
EDGE_ROWS = [
    (1, "yellow", "2024-06-01 08:00:00", "2024-06-01 08:30:00", 10, 5, 20, 3, 25, None, True, 1800, 25),
    (2, "yellow", "2024-06-01 08:00:00", "2024-06-01 08:00:00", 10, 0, 0, 0, 0, None, True, 0, 0),
    (3, "yellow", "2024-06-01 08:00:00", "2024-06-01 18:00:00", 10, 200, 500, 0, 500, None, True, 36000, 500),
    (4, "yellow", "2024-06-01 08:00:00", "2024-06-01 18:00:01", 10, 5, 20, 3, 25, None, False, None, None),
    (5, "yellow", "2024-06-01 08:00:00", "2024-06-01 08:30:00", 10, 200.01, 20, 3, 25, None, False, None, None),
    (6, "yellow", "2024-06-01 08:00:00", "2024-06-01 08:30:00", 10, -0.01, 20, 3, 25, None, False, None, None),
    (7, "yellow", "2024-06-01 08:00:00", "2024-06-01 08:30:00", 10, None, 20, 3, 25, None, False, None, None),
    (8, "yellow", "2024-06-01 08:00:00", "2024-06-01 08:30:00", 10, float("nan"), 20, 3, 25, None, False, None, None),
    (9, "yellow", None, "2024-06-01 08:30:00", 10, 5, 20, 3, 25, None, False, None, None),
    (10, "yellow", "2024-06-01 08:00:00", None, 10, 5, 20, 3, 25, None, False, None, None),
    (11, "yellow", "2024-06-01 08:00:00", "2024-06-01 07:59:00", 10, 5, 20, 3, 25, None, False, None, None),
    (12, "green", "2024-06-01 08:00:00", "2024-06-01 08:30:00", 20, 5, None, None, None, None, True, 1800, 0),
    (13, "green", "2024-06-01 08:00:00", "2024-06-01 08:30:00", 20, 5, -10, 0, -10, None, True, 1800, -10),
    (14, "green", "2024-06-01 08:00:00", "2024-06-01 08:30:00", None, 5, 20, 3, 25, None, True, 1800, 25),
    (15, "green", "2024-06-01 08:00:00.9", "2024-06-01 08:00:01.1", 30, 5, 20, 3, 25, None, True, 1, 25),
    (16, "green", "2024-06-01 08:00:00.9", "2024-06-01 08:00:00.1", 30, 5, 20, 3, 25, None, False, None, None),
    (17, "green", "2024-06-01 23:50:00", "2024-06-02 00:20:00", 20, 5, 20, 3, 25, None, True, 1800, 25),
    (18, "fhvhv", "2024-06-01 08:00:00", "2024-06-01 08:30:00", 10, 5, 20, 3, None, 2.75, True, 1800, 28.75),
    (19, "fhvhv", "2024-06-01 08:00:00", "2024-06-01 08:30:00", 10, 5, 20, 3, None, None, True, 1800, 0),
    (21, "yellow", "2009-01-01 08:00:00", "2009-01-01 08:30:00", 10, 5, 20, 3, 25, None, True, 1800, 25),
    (22, "yellow", "2024-06-01 08:00:00", "2024-06-01 08:30:00", 10, 5, 20, 3, 25, None, True, 1800, 25),
]


def _feeds(spark):
    rows = {"yellow": [], "green": [], "fhvhv": []}
    for (i, service, pickup, dropoff, pu, miles, fare, tip, total, congestion, *_rest) in EDGE_ROWS:
        miles = None if miles is None else float(miles)
        fare = None if fare is None else float(fare)
        tip = None if tip is None else float(tip)
        total = None if total is None else float(total)
        if service == "fhvhv":
            rows[service].append({
                "pickup_datetime": ts(pickup), "dropoff_datetime": ts(dropoff),
                "PULocationID": pu, "DOLocationID": 1, "trip_miles": miles,
                "base_passenger_fare": fare, "tips": tip, "tolls": 1.0, "sales_tax": 2.0,
                "congestion_surcharge": congestion, "source_file": f"{service}_tripdata_2024-06.parquet"})
        else:
            prefix = "tpep" if service == "yellow" else "lpep"
            rows[service].append({
                f"{prefix}_pickup_datetime": ts(pickup), f"{prefix}_dropoff_datetime": ts(dropoff),
                "PULocationID": pu, "DOLocationID": 1, "trip_distance": miles,
                "fare_amount": fare, "tip_amount": tip, "total_amount": total,
                "source_file": f"{service}_tripdata_2024-06.parquet"})
    return {s: raw_frame(spark, s, r) for s, r in rows.items()}


@pytest.fixture()
def feeds(spark):
    return _feeds(spark)


def test_kept_rows_durations_and_totals(spark, feeds):
    silver = silver_from_feeds(feeds).toPandas()
    kept = [r for r in EDGE_ROWS if r[10]]
    assert len(silver) == len(kept)
    got = sorted(zip(silver.duration_min.round(9), silver.total_amount))
    want = sorted((round(r[11] / 60, 9), float(r[12])) for r in kept)
    assert got == want


def test_rejects_with_first_failed_rule(spark, feeds):
    from tripflow.operators.conform import conform, union_services
    from tripflow.feeds import CONFORMED_FEEDS
    union = union_services(conform(feeds[s], CONFORMED_FEEDS[s]) for s in feeds)
    reasons = sorted(r.reason for r in rejected_trips(union).collect())
    assert reasons == sorted(["bad_duration", "bad_distance", "bad_distance", "bad_distance",
                              "bad_distance", "missing_time", "missing_time",
                              "ends_before_start", "ends_before_start"])


def test_daily_revenue_by_zone(spark, feeds):
    daily = gold.daily_revenue_by_zone(silver_from_feeds(feeds))
    expected = pd.DataFrame([
        ("2009-01-01", 10, "yellow", 1, 25.0, 5.0, 30.0),
        ("2024-06-01", 10, "fhvhv", 2, 28.75, 5.0, 30.0),
        ("2024-06-01", 10, "yellow", 4, 550.0, 52.5, 165.0),
        ("2024-06-01", 20, "green", 3, 15.0, 5.0, 30.0),
        ("2024-06-01", 30, "green", 1, 25.0, 5.0, 1 / 60),
        ("2024-06-01", None, "green", 1, 25.0, 5.0, 30.0),
    ], columns=daily.columns)
    assert_same_rows(daily, expected)


def test_top_zones_break_ties_by_zone_with_null_last(spark, feeds):
    top = reports.top_zones_by_revenue(gold.daily_revenue_by_zone(silver_from_feeds(feeds)))
    zones = [r.pu_location_id for r in top.collect()]
    assert zones == [10, 30, None, 20]


def test_cleaning_twice_changes_nothing(spark, feeds):
    from tripflow.operators.cleaning import clean_trips
    once = silver_from_feeds(feeds)
    twice = clean_trips(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
