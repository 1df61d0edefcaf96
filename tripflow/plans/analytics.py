"""Analytic queries over Silver trips, the Gold tables and single raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.feeds import CONFORMED_FEEDS, SERVICES, SILVER_SERVICES
from tripflow.operators import approx, fleet, quality, reports, rollups, services, zones
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.conform import conform, union_services
from tripflow.plans import sql
from tripflow.plans.gold import gold_plan, publish_gold, read_gold
from tripflow.plans.inputs import raw_feed, silver_plan
from tripflow.plans.silver import publish_silver, raw_paths, read_silver
from tripflow.session import Lake


def od_matrix_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trips, revenue and mean minutes per month, service, pickup zone and drop-off zone."""
    return zones.od_matrix_monthly(silver_plan(spark, input_dir))


def top_zones_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five pickup zones with the most revenue on each date, all services together."""
    return zones.top_zones_per_day(silver_plan(spark, input_dir))


def rolling_7day_zone_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trips and revenue of each pickup zone over the trailing seven calendar days."""
    return zones.rolling_zone_revenue(silver_plan(spark, input_dir), days=7)


def zone_net_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily departures, arrivals and net inflow per zone, NULL zones left out."""
    return zones.zone_net_flow(silver_plan(spark, input_dir))


def peak_hour_by_zone(spark: SparkSession, input_dir: str) -> DataFrame:
    """The busiest hour of day of each pickup zone, from a rebuilt hourly Gold table."""
    return zones.peak_hour_by_zone(gold_plan(spark, input_dir, "hourly_demand_by_zone"))


def revenue_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trips and revenue per service, month and zone, rolled up to service and month, service,
    and a grand total; ``grouping_level`` counts the grouping columns kept (3 down to 0)."""
    return rollups.revenue_rollup(silver_plan(spark, input_dir))


def monthly_zone_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """The daily Gold table rolled up to months, with trip-weighted means."""
    return rollups.monthly_zone_summary(gold_plan(spark, input_dir, "daily_revenue_by_zone"))


def revenue_day_over_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each date's revenue per service beside the previous calendar day's, with the change."""
    daily = gold_plan(spark, input_dir, "daily_revenue_by_zone")
    return rollups.revenue_day_over_day(reports.revenue_by_day(daily))


def speed_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average speed per service and hour as total miles over total hours, moving trips only."""
    return rollups.speed_by_hour(silver_plan(spark, input_dir))


def fhvhv_wait_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Wait from request to pickup, in minutes, per pickup zone and hour of pickup."""
    return services.fhvhv_wait_times(raw_feed(spark, input_dir, "fhvhv"))


def fhvhv_license_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each licence's share of the day's app rides."""
    return services.fhvhv_license_share(raw_feed(spark, input_dir, "fhvhv"))


def fhvhv_driver_pay_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of passenger fares paid to drivers, per pickup month and licence, paid rides only."""
    return services.fhvhv_driver_pay_share(raw_feed(spark, input_dir, "fhvhv"))


def shared_ride_match_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily shared-ride requests, how many were matched, and the rate (NULL without requests)."""
    return services.shared_ride_match_rate(raw_feed(spark, input_dir, "fhvhv"))


def accessible_ride_match_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily wheelchair-accessible vehicle requests per licence, how many got such a vehicle,
    and the rate (NULL without requests). Flags compare exactly; blank counts as not 'Y'."""
    return services.accessible_ride_match_rate(raw_feed(spark, input_dir, "fhvhv"))


def recorded_time_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """How far the app-recorded trip time strays from the pickup and drop-off timestamps, per
    licence and pickup month, over rides with both timestamps."""
    return services.recorded_time_gap(raw_feed(spark, input_dir, "fhvhv"))


def fhv_base_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly trips per dispatching base, with how many carry a pickup zone and drop-off time."""
    return services.fhv_base_activity(raw_feed(spark, input_dir, "fhv"))


def tip_rate_by_payment_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tipping per service and payment type over fared trips: tipped share and tips per fare."""
    return services.tip_rate_by_payment_type(
        {s: raw_feed(spark, input_dir, s) for s in ("yellow", "green")})


def fhvhv_zero_total_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per pickup date, Silver app rides whose total became 0.0 because a fee part was missing,
    and the fares those rides carried."""
    return quality.fhvhv_zero_total_audit(raw_feed(spark, input_dir, "fhvhv"))


def late_trip_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per raw monthly file, rows whose pickup lies before or after the file's month."""
    return quality.late_trip_report({s: raw_feed(spark, input_dir, s) for s in SERVICES})


def duplicate_trip_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats of Silver per service and pickup date."""
    return quality.duplicate_trip_report(silver_plan(spark, input_dir))


def layer_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store Silver and both Gold tables, then check they agree per date and service."""
    lake = Lake.for_run(spark)
    publish_silver(spark, silver_plan(spark, input_dir), lake.silver(), raw_paths(input_dir))
    silver = read_silver(spark, lake.silver())
    publish_gold(spark, silver, lake, inputs=[lake.silver()])
    return quality.reconcile(silver, read_gold(spark, lake, "daily_revenue_by_zone"),
                             read_gold(spark, lake, "hourly_demand_by_zone"))


def approx_distinct_destinations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate number of different drop-off zones reached from each pickup zone."""
    return approx.approx_distinct_destinations(silver_plan(spark, input_dir))


def approx_distance_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip distance per service."""
    return approx.approx_distance_quantiles(silver_plan(spark, input_dir))


def approx_top_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty busiest (pickup zone, drop-off zone) routes with non-NULL zones."""
    return approx.top_routes(silver_plan(spark, input_dir), k=20)


def stratified_trip_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """A one-percent sample of Silver trips, each row kept independently within its service."""
    return approx.stratified_sample(silver_plan(spark, input_dir), fraction=0.01,
                                    strata=SILVER_SERVICES)


def peak_trips_under_way(spark: SparkSession, input_dir: str) -> DataFrame:
    """The most trips under way at once, per service and day: the fleet size needed."""
    return zones.peak_trips_under_way(silver_plan(spark, input_dir))


def minimum_fleet(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fewest vehicles that could have driven each day's trips."""
    return fleet.minimum_fleet(silver_plan(spark, input_dir))


#: Raw tables by their columns: the next month's yellow files come in a changed layout.
RAW_TABLES = (*(f"{s}_trips" for s in SERVICES), "yellow_trips_next")


def raw_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every column of every raw file: type, gaps, odd values, distinct values and range."""
    profiles = [quality.profile_columns(spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet"))
                .select(F.lit(name).alias("table_name"), "*") for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, profiles)


def revenue_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """How each pickup month's trips and revenue grew as later monthly files arrived."""
    feeds = [conform(raw_feed(spark, input_dir, s), CONFORMED_FEEDS[s], keep=("source_file",))
             for s in SILVER_SERVICES]
    return rollups.revenue_restatement(clean_trips(union_services(feeds), keep=("source_file",)))


# ---- reference SQL -------------------------------------------------------------------------

def column_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """The profile of the named and typed ``columns`` of one raw table."""
    def one(name: str, kind: str) -> str:
        number, time, text = kind in ("int", "bigint", "double"), kind == "timestamp_ntz", kind == "string"
        # As text, since a file's statistics leave NaN out and isnan() would trust them.
        real = f"CAST({name} AS VARCHAR) = 'nan'" if kind == "double" else "false"
        bounds = [f"CAST({f'{side}({name}) FILTER (WHERE ({real}) IS NOT TRUE)' if number else 'NULL'} AS DOUBLE)" for side in ("min", "max")]
        times = [f"CAST({f'{side}({name})' if time else 'NULL'} AS TIMESTAMP)" for side in ("min", "max")]
        return f"""
SELECT '{table}' AS table_name, source_file, '{name}' AS column_name, '{kind}' AS data_type, count(*) AS rows,
       count(*) - count({name}) AS nulls, count(*) FILTER (WHERE {real}) AS nans,
       count(*) FILTER (WHERE {f"trim({name}, ' ') = ''" if text else "false"}) AS blanks,
       count(DISTINCT {name}) AS distinct_values, {bounds[0]} AS min_number, {bounds[1]} AS max_number,
       {times[0]} AS min_time, {times[1]} AS max_time
FROM {table} GROUP BY source_file"""
    return " UNION ALL ".join(one(name, kind) for name, kind in columns if name != "source_file")


_PERIOD = "'_(\\d{4})-(\\d{2})\\.parquet$'"

OD_MATRIX_MONTHLY_SQL = sql.with_silver("""
SELECT substr(pickup_date, 1, 7) AS pickup_month, service_type, pu_location_id, do_location_id,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue,
       avg(duration_min) AS avg_duration_min
FROM silver_trips GROUP BY ALL
""")
TOP_ZONES_PER_DAY_SQL = sql.with_silver("""
SELECT pickup_date, CAST(zone_rank AS INTEGER) AS zone_rank, pu_location_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date
                               ORDER BY revenue DESC, pu_location_id ASC NULLS LAST) AS zone_rank
  FROM (SELECT pickup_date, pu_location_id, sum(total_amount) AS revenue
        FROM silver_trips GROUP BY ALL))
WHERE zone_rank <= 5
""")
ROLLING_7DAY_ZONE_REVENUE_SQL = sql.with_silver("""
SELECT pickup_date, pu_location_id,
       CAST(sum(trips) OVER w AS BIGINT) AS trips_7d, sum(revenue) OVER w AS revenue_7d
FROM (SELECT pu_location_id, pickup_date, CAST(pickup_date AS DATE) AS d, count(*) AS trips,
             sum(total_amount) AS revenue FROM silver_trips GROUP BY ALL)
WINDOW w AS (PARTITION BY pu_location_id ORDER BY d
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
""")
ZONE_NET_FLOW_SQL = sql.with_silver("""
SELECT pickup_date, zone, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(arr) - sum(dep) AS BIGINT) AS net_inflow
FROM (SELECT pickup_date, pu_location_id AS zone, 1 AS dep, 0 AS arr FROM silver_trips
      UNION ALL SELECT pickup_date, do_location_id, 0, 1 FROM silver_trips)
WHERE zone IS NOT NULL GROUP BY ALL
""")
PEAK_HOUR_BY_ZONE_SQL = sql.with_gold("""
SELECT pu_location_id, CAST(arg_max(pickup_hour, trips * 100 - pickup_hour) AS INTEGER) AS peak_hour,
       CAST(max(trips) AS BIGINT) AS peak_trips, CAST(sum(trips) AS BIGINT) AS total_trips
FROM (SELECT pu_location_id, pickup_hour, sum(trips) AS trips
      FROM hourly_demand_by_zone GROUP BY ALL)
GROUP BY pu_location_id
""")
REVENUE_ROLLUP_SQL = sql.with_silver("""
SELECT CAST(3 - (grouping(service_type) + grouping(pickup_month) + grouping(pu_location_id))
            AS INTEGER) AS grouping_level,
       service_type, pickup_month, pu_location_id, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue
FROM (SELECT *, substr(pickup_date, 1, 7) AS pickup_month FROM silver_trips)
GROUP BY ROLLUP (service_type, pickup_month, pu_location_id)
""")
MONTHLY_ZONE_SUMMARY_SQL = sql.with_silver("""
SELECT substr(pickup_date, 1, 7) AS pickup_month, pu_location_id, service_type,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_miles, avg(duration_min) AS avg_duration_min
FROM silver_trips GROUP BY ALL
""")
REVENUE_DAY_OVER_DAY_SQL = sql.with_silver("""
SELECT c.pickup_date, c.service_type, c.total_revenue, p.total_revenue AS prev_revenue,
       c.total_revenue - p.total_revenue AS change
FROM r c LEFT JOIN r p ON p.service_type = c.service_type
 AND CAST(p.pickup_date AS DATE) + INTERVAL 1 DAY = CAST(c.pickup_date AS DATE)
""", ("r", "SELECT pickup_date, service_type, sum(total_amount) AS total_revenue "
           "FROM silver_trips GROUP BY ALL"))
SPEED_BY_HOUR_SQL = sql.with_silver("""
SELECT service_type, pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       sum(trip_distance) / (sum(duration_min) / 60.0) AS avg_mph
FROM silver_trips WHERE duration_min > 0 GROUP BY ALL
""")
FHVHV_WAIT_TIMES_SQL = """
SELECT PULocationID AS pu_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(count(*) AS BIGINT) AS trips,
       avg(epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 60e6 AS avg_wait_min,
       max(epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 60e6 AS max_wait_min
FROM fhvhv_trips
WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL
  AND pickup_datetime >= request_datetime
GROUP BY ALL
"""
FHVHV_LICENSE_SHARE_SQL = """
SELECT pickup_date, hvfhs_license_num, trips,
       trips / sum(trips) OVER (PARTITION BY pickup_date) AS share
FROM (SELECT strftime(pickup_datetime, '%Y-%m-%d') AS pickup_date, hvfhs_license_num,
             CAST(count(*) AS BIGINT) AS trips FROM fhvhv_trips GROUP BY ALL)
"""
FHVHV_DRIVER_PAY_SHARE_SQL = """
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, hvfhs_license_num,
       CAST(count(*) AS BIGINT) AS trips, sum(base_passenger_fare) AS fares,
       sum(driver_pay) AS driver_pay, sum(driver_pay) / sum(base_passenger_fare) AS pay_share
FROM fhvhv_trips WHERE base_passenger_fare > 0 GROUP BY ALL
"""
SHARED_RIDE_MATCH_RATE_SQL = """
SELECT pickup_date, shared_requests, shared_matches,
       CASE WHEN shared_requests > 0 THEN shared_matches / shared_requests END AS match_rate
FROM (SELECT strftime(pickup_datetime, '%Y-%m-%d') AS pickup_date,
             CAST(count(*) FILTER (WHERE shared_request_flag = 'Y') AS BIGINT) AS shared_requests,
             CAST(count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y')
                  AS BIGINT) AS shared_matches
      FROM fhvhv_trips GROUP BY ALL)
"""
ACCESSIBLE_RIDE_MATCH_RATE_SQL = """
SELECT pickup_date, hvfhs_license_num, wav_requests, wav_matches,
       CASE WHEN wav_requests > 0 THEN wav_matches / wav_requests END AS match_rate
FROM (SELECT strftime(pickup_datetime, '%Y-%m-%d') AS pickup_date, hvfhs_license_num,
             CAST(count(*) FILTER (WHERE wav_request_flag = 'Y') AS BIGINT) AS wav_requests,
             CAST(count(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y')
                  AS BIGINT) AS wav_matches
      FROM fhvhv_trips GROUP BY ALL)
"""
RECORDED_TIME_GAP_SQL = """
SELECT hvfhs_license_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips, avg(gap) AS avg_gap_seconds,
       CAST(max(gap) AS BIGINT) AS max_gap_seconds,
       CAST(count(*) FILTER (WHERE gap > 60) AS BIGINT) AS trips_off_by_more
FROM (SELECT *, abs(trip_time - date_diff('second', pickup_datetime, dropoff_datetime)) AS gap
      FROM fhvhv_trips WHERE dropoff_datetime IS NOT NULL)
GROUP BY ALL
"""
FHV_BASE_ACTIVITY_SQL = f"""
SELECT upper(trim(dispatching_base_num, ' ')) AS base_num,
       NULLIF(regexp_extract(source_file, {_PERIOD}, 1), '') AS year,
       NULLIF(regexp_extract(source_file, {_PERIOD}, 2), '') AS month,
       CAST(count(*) AS BIGINT) AS trips, CAST(count(PUlocationID) AS BIGINT) AS with_pickup_zone,
       CAST(count(dropOff_datetime) AS BIGINT) AS with_dropoff_time
FROM fhv_trips GROUP BY ALL
"""
TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT service_type, payment_type, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE tip > 0) AS BIGINT) AS tipped_trips,
       sum(tip) / sum(fare_amount) AS tip_rate
FROM (SELECT 'yellow' AS service_type, payment_type, fare_amount, coalesce(tip_amount, 0.0) AS tip
      FROM yellow_trips WHERE fare_amount > 0
      UNION ALL
      SELECT 'green', payment_type, fare_amount, coalesce(tip_amount, 0.0)
      FROM green_trips WHERE fare_amount > 0)
GROUP BY ALL
"""
FHVHV_ZERO_TOTAL_AUDIT_SQL = sql.with_silver("""
SELECT pickup_date, CAST(count(*) AS BIGINT) AS zeroed_trips, sum(fare_amount) AS fare_in_zeroed
FROM (SELECT CAST(pickup_datetime AS TIMESTAMP) AS p, CAST(dropoff_datetime AS TIMESTAMP) AS d,
             trip_miles, coalesce(base_passenger_fare, 0.0) AS fare_amount
      FROM fhvhv_trips
      WHERE base_passenger_fare IS NULL OR tips IS NULL OR tolls IS NULL OR sales_tax IS NULL
         OR congestion_surcharge IS NULL) z
JOIN LATERAL (SELECT strftime(z.p, '%Y-%m-%d') AS pickup_date) ON true
WHERE z.p IS NOT NULL AND z.d IS NOT NULL AND z.trip_miles BETWEEN 0 AND 200 AND z.d >= z.p
  AND date_diff('second', date_trunc('second', z.p), date_trunc('second', z.d)) / 60.0
      BETWEEN 0 AND 600
GROUP BY pickup_date
""")


def _late_branch(service: str, pickup: str) -> str:
    return f"""
SELECT '{service}' AS service, source_file, {pickup} AS pickup,
       make_date(CAST(regexp_extract(source_file, {_PERIOD}, 1) AS INTEGER),
                 CAST(regexp_extract(source_file, {_PERIOD}, 2) AS INTEGER), 1) AS start
FROM {service}_trips WHERE regexp_extract(source_file, {_PERIOD}, 1) <> ''"""


LATE_TRIP_REPORT_SQL = f"""
SELECT service, source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE pickup < CAST(start AS TIMESTAMP)) AS BIGINT) AS before_month,
       CAST(count(*) FILTER (WHERE pickup >= CAST(start + INTERVAL 1 MONTH AS TIMESTAMP))
            AS BIGINT) AS after_month,
       CAST(count(*) FILTER (WHERE pickup IS NULL) AS BIGINT) AS missing_pickup
FROM ({' UNION ALL '.join(_late_branch(s, p) for s, p in [
    ('yellow', 'tpep_pickup_datetime'), ('green', 'lpep_pickup_datetime'),
    ('fhvhv', 'pickup_datetime'), ('fhv', 'pickup_datetime')])})
GROUP BY ALL
"""
DUPLICATE_TRIP_REPORT_SQL = sql.with_silver("""
SELECT service_type, pickup_date, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM silver_trips GROUP BY ALL)
GROUP BY service_type, pickup_date
""")
LAYER_RECONCILIATION_SQL = sql.with_silver("""
SELECT pickup_date, service_type, CAST(count(*) AS BIGINT) AS silver_trips,
       sum(total_amount) AS silver_revenue, CAST(count(*) AS BIGINT) AS daily_trips,
       sum(total_amount) AS daily_revenue, CAST(count(*) AS BIGINT) AS hourly_trips
FROM silver_trips GROUP BY ALL
""")

PEAK_TRIPS_UNDER_WAY_SQL = sql.with_silver("""
SELECT service_type, strftime(day, '%Y-%m-%d') AS date, CAST(max(n) AS BIGINT) AS peak_trips,
       arg_min(instant, row(-n, instant)) AS peak_at
FROM (
  SELECT service_type, day, instant, sum(change) OVER (PARTITION BY service_type, day ORDER BY instant) AS n
  FROM (
    SELECT service_type, day, instant, sum(change) AS change FROM (
      SELECT service_type, day, greatest(pickup_datetime, day) AS instant, 1 AS change FROM days
      UNION ALL
      SELECT service_type, day, dropoff_datetime, -1 FROM days
      WHERE dropoff_datetime < day + INTERVAL 1 DAY)
    GROUP BY ALL))
GROUP BY service_type, day
""", ("days", """
  SELECT service_type, pickup_datetime, dropoff_datetime, unnest(generate_series(
         date_trunc('day', pickup_datetime),
         date_trunc('day', dropoff_datetime - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day
  FROM silver_trips WHERE pickup_datetime < dropoff_datetime"""))

_YELLOW_NEXT = [(n, "bigint" if n.endswith("LocationID") else k) for n, k in schemas.columns_of(schemas.YELLOW_RAW)]
RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    [column_profile_sql(f"{s}_trips", schemas.columns_of(schemas.RAW_SCHEMAS[s])) for s in SERVICES]
    + [column_profile_sql("yellow_trips_next", [*_YELLOW_NEXT, ("zone_entry_fee", "double")])])
