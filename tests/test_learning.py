"""Forecasts, fare flags and demand clusters against brute force on small built inputs."""

from __future__ import annotations

import datetime as dt
import math

from tests.builders import raw_frame, ts
from tripflow.operators.anomalies import fare_anomaly_flags
from tripflow.operators.forecast import hourly_demand_forecast
from tripflow.plans.silver import silver_from_feeds
from tripflow import schemas


def _hourly(spark, rows):
    return spark.createDataFrame(rows, schemas.HOURLY_DEMAND_BY_ZONE)


def test_forecast_is_the_weekday_hour_average_of_the_last_four_weeks(spark):
    # Made-up hourly counts: 35 days for zone 1, and zone 2 only long after the forecast starts.
    first = dt.date(2024, 6, 1)
    rows = [((first + dt.timedelta(days=d)).isoformat(), 8, 1, "yellow", d + 1) for d in range(35)]
    rows.append(("2025-01-15", 8, 2, "yellow", 1))
    start = first + dt.timedelta(days=35)
    got = hourly_demand_forecast(_hourly(spark, rows), start.isoformat(), horizon_days=7).collect()
    assert len({(r.pu_location_id, r.forecast_date, r.pickup_hour) for r in got}) == len(got) == 2 * 7 * 24
    for r in got:
        day = (dt.date.fromisoformat(r.forecast_date) - start).days
        past = [35 + day - 7 * week + 1 for week in range(1, 5)]
        expected = sum(past) / 4 if (r.pu_location_id, r.pickup_hour) == (1, 8) else 0.0
        assert math.isclose(r.predicted_trips, expected)


def _trip(pickup, miles, minutes, fare, zone=1):
    start = ts(pickup)
    return {"tpep_pickup_datetime": start,
            "tpep_dropoff_datetime": start + dt.timedelta(minutes=minutes),
            "PULocationID": zone, "DOLocationID": 2, "trip_distance": miles, "fare_amount": fare,
            "tip_amount": 0.0, "total_amount": fare, "source_file": "yellow_tripdata_2024-06.parquet"}


def test_fare_flags(spark):
    # Made-up trips: thirty ordinary three-mile fares and four odd ones.
    trips = [_trip("2024-06-03 10:00:00", 3.2, 15, 14.0 + (i % 5)) for i in range(30)]
    trips += [_trip("2024-06-03 11:00:00", 3.5, 15, 400.0),
              _trip("2024-06-03 12:00:00", 3.1, 14, -14.0),
              _trip("2024-06-03 13:00:00", 0.0, 0, 9.0),
              _trip("2024-06-03 14:00:00", 3.3, 16, 16.0),
              _trip("2024-06-03 15:00:00", 60.0, 90, 5000.0)]
    feeds = {"yellow": raw_frame(spark, "yellow", trips), "green": raw_frame(spark, "green", []),
             "fhvhv": raw_frame(spark, "fhvhv", [])}
    flags = {(r.fare_amount, r.reason) for r in fare_anomaly_flags(silver_from_feeds(feeds)).collect()}
    assert flags == {(400.0, "fare_too_high"), (5000.0, "fare_too_high"), (-14.0, "negative_fare"), (9.0, "fare_without_trip")}
