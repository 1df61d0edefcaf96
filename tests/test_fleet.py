"""The minimum fleet against a search for the largest matching, on trips made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from tripflow.operators.fleet import minimum_fleet

START = dt.datetime(2024, 6, 1)
SCHEMA = ("service_type string, pickup_date string, pickup_datetime timestamp, dropoff_datetime timestamp, "
          "pu_location_id int, do_location_id int")


def _fewest(trips):
    """Trips less the most that can follow another one, found by augmenting paths."""
    after = [[j for j, b in enumerate(trips) if a[5] == b[4] and a[5] not in (None, 264, 265)
              and dt.timedelta(0) < b[2] - a[3] <= dt.timedelta(minutes=30)] for a in trips]
    taken = {}

    def follow(i, seen):
        for j in after[i]:
            if j not in seen:
                seen.add(j)
                if j not in taken or follow(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return len(trips) - sum(follow(i, set()) for i in range(len(trips)))


def test_fewest_vehicles(spark):
    rng = random.Random(3)
    days = {}
    for day in range(12):
        trips = []
        for _ in range(rng.randrange(1, 60)):
            pickup = START + dt.timedelta(days=day, minutes=5 * rng.randrange(60))
            zones = [rng.choice([1, 1, 1, 2, 264, None]) for _ in range(2)]
            trips.append(("yellow", f"day {day}", pickup, pickup + dt.timedelta(minutes=5 * rng.randrange(8)), *zones))
        days[f"day {day}"] = trips + trips[:1]
    rows = [t for trips in days.values() for t in trips]
    got = {r.pickup_date: (r.trips, r.vehicles) for r in minimum_fleet(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {day: (len(trips), _fewest(trips)) for day, trips in days.items()}
