"""Reference SQL (DuckDB dialect) that states what the trip queries return.

The raw tables are views named ``yellow_trips``, ``green_trips``, ``fhvhv_trips``, ``fhv_trips``
and ``customer_orders``. ``with_silver`` prefixes a query with the Silver definition so it can
select from ``union_services`` and ``silver_trips``.
"""

UNION_SERVICES_SQL = """
SELECT CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS pu_location_id,
       CAST(DOLocationID AS INTEGER) AS do_location_id,
       CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(COALESCE(fare_amount, 0.0) AS DOUBLE) AS fare_amount,
       CAST(COALESCE(tip_amount, 0.0) AS DOUBLE) AS tip_amount,
       CAST(COALESCE(total_amount, 0.0) AS DOUBLE) AS total_amount,
       'yellow' AS service_type
FROM yellow_trips
UNION ALL
SELECT CAST(lpep_pickup_datetime AS TIMESTAMP), CAST(lpep_dropoff_datetime AS TIMESTAMP),
       CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER), CAST(trip_distance AS DOUBLE),
       CAST(COALESCE(fare_amount, 0.0) AS DOUBLE), CAST(COALESCE(tip_amount, 0.0) AS DOUBLE),
       CAST(COALESCE(total_amount, 0.0) AS DOUBLE), 'green'
FROM green_trips
UNION ALL
SELECT CAST(pickup_datetime AS TIMESTAMP), CAST(dropoff_datetime AS TIMESTAMP),
       CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER), CAST(trip_miles AS DOUBLE),
       CAST(COALESCE(base_passenger_fare, 0.0) AS DOUBLE), CAST(COALESCE(tips, 0.0) AS DOUBLE),
       CAST(COALESCE(base_passenger_fare + tips + tolls + sales_tax + congestion_surcharge, 0.0)
            AS DOUBLE),
       'fhvhv'
FROM fhvhv_trips
"""

DURATION_SQL = ("date_diff('second', date_trunc('second', pickup_datetime), "
                "date_trunc('second', dropoff_datetime)) / 60.0")

SILVER_TRIPS_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance,
       fare_amount, tip_amount, total_amount, service_type,
       {DURATION_SQL} AS duration_min,
       strftime(pickup_datetime, '%Y-%m-%d') AS pickup_date,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour
FROM union_services
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND trip_distance BETWEEN 0 AND 200
  AND dropoff_datetime >= pickup_datetime
  AND {DURATION_SQL} BETWEEN 0 AND 600
"""

DAILY_REVENUE_BY_ZONE_SQL = """
SELECT pickup_date, pu_location_id, service_type, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS avg_miles,
       avg(duration_min) AS avg_duration_min
FROM silver_trips GROUP BY pickup_date, pu_location_id, service_type
"""

HOURLY_DEMAND_BY_ZONE_SQL = """
SELECT pickup_date, pickup_hour, pu_location_id, service_type, CAST(count(*) AS BIGINT) AS trips
FROM silver_trips GROUP BY pickup_date, pickup_hour, pu_location_id, service_type
"""


def with_silver(body: str, *ctes: tuple[str, str]) -> str:
    """``body`` preceded by the union_services and silver_trips definitions and any extra CTEs."""
    parts = [f"union_services AS ({UNION_SERVICES_SQL})", f"silver_trips AS ({SILVER_TRIPS_SQL})"]
    parts.extend(f"{name} AS ({sql})" for name, sql in ctes)
    return "WITH " + ",\n".join(parts) + "\n" + body


def with_gold(body: str) -> str:
    """``body`` over the two Gold tables, derived from Silver."""
    return with_silver(body, ("daily_revenue_by_zone", DAILY_REVENUE_BY_ZONE_SQL),
                       ("hourly_demand_by_zone", HOURLY_DEMAND_BY_ZONE_SQL))
