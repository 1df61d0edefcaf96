"""How each raw feed maps onto the common trip columns.

A feed is a declarative mapping, so a new service needs an entry here and no new logic. The
other for-hire feed (fhv) is ingested into Bronze but lacks fares, so it has no mapping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow import schemas


@dataclass(frozen=True)
class Feed:
    service: str
    pickup: str
    dropoff: str
    pu_zone: str
    do_zone: str
    distance: str
    fare: str
    tip: str
    # Parts added left to right to form the total; one column means it is copied.
    total_parts: tuple[str, ...]

    def total(self) -> Column:
        parts = [F.col(p) for p in self.total_parts]
        expr = parts[0]
        for part in parts[1:]:
            expr = expr + part
        return expr


YELLOW = Feed("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
              "DOLocationID", "trip_distance", "fare_amount", "tip_amount", ("total_amount",))
GREEN = Feed("green", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
             "DOLocationID", "trip_distance", "fare_amount", "tip_amount", ("total_amount",))
# The app-ride feed has no total column; it is the sum of five parts, NULL if any part is.
FHVHV = Feed("fhvhv", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
             "trip_miles", "base_passenger_fare", "tips",
             ("base_passenger_fare", "tips", "tolls", "sales_tax", "congestion_surcharge"))

CONFORMED_FEEDS = {f.service: f for f in (YELLOW, GREEN, FHVHV)}

# Pickup column of every feed, fhv included.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime",
                 "fhvhv": "pickup_datetime", "fhv": "pickup_datetime"}

SERVICES = ("yellow", "green", "fhvhv", "fhv")
SILVER_SERVICES = ("yellow", "green", "fhvhv")
RAW_SCHEMAS = schemas.RAW_SCHEMAS
