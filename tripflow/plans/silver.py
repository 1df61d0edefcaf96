"""Silver: the three conformed feeds stacked, cleaned and stored partitioned by pickup date and
service, plus the side outputs of cleaning (rejected trips and a quality report).

Silver is always replaced as a whole, so dates that no longer have trips disappear. The rows
are rebalanced on the partition columns before the write, so every partition is written in
files of the advisory size however many tasks produced it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import schemas
from tripflow.feeds import CONFORMED_FEEDS, SILVER_SERVICES
from tripflow.functions import in_months, month_of_date
from tripflow.operators.cleaning import REJECT_REASONS, clean_trips, reject_reason, rejected_trips
from tripflow.operators.conform import conform, union_services
from tripflow.plans import sql
from tripflow.plans.inputs import conformed, raw_feed, silver_plan, union_of_services
from tripflow.session import Lake
from tripflow.sources import layouts, tables
from tripflow.sources.packing import pack_files


def silver_from_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Silver rows from raw (or Bronze) feed DataFrames keyed by service."""
    return clean_trips(union_of_feeds(feeds))


def union_of_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    return union_services(conform(feeds[s], CONFORMED_FEEDS[s]) for s in SILVER_SERVICES)


def publish_silver(spark: SparkSession, silver: DataFrame, path: str,
                   inputs: Iterable[str] = (), fmt: str = "parquet") -> None:
    """Replace the whole Silver table at ``path``; refuse a target overlapping an input."""
    tables.refuse_overlap(path, inputs)
    layouts.follow_rows(spark, path, silver, schemas.SILVER_TRIPS)
    tables.overwrite_table(tables.balanced(silver, schemas.SILVER_PARTITIONS), path,
                           schemas.SILVER_PARTITIONS, fmt)


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return layouts.read_table(spark, path, schemas.SILVER_TRIPS, fmt)


def compact_silver(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Merge the many small files that streaming and frequent rebuilds leave in the Silver table.

    Returns ``pickup_date``, ``service_type``, ``trips``, ``files_before`` and ``files_after`` of every
    partition. Rows stay as they are; partitions with a single file aren't touched.
    """
    schema = layouts.recorded_layout(spark, path) or schemas.SILVER_TRIPS
    return pack_files(spark, path, schema, schemas.SILVER_PARTITIONS, fmt=fmt).withColumnRenamed("rows", "trips")


def rebuild_months(spark: SparkSession, silver: DataFrame, path: str, months: Iterable[str],
                   fmt: str = "parquet") -> None:
    """Replace only the partitions of the chosen pickup months ('yyyy-MM') of a stored Silver.

    Partitions of other months stay as they are; a date that no longer has trips is emptied.
    """
    months = sorted(set(months))
    tables.replace_slice(spark, silver.where(in_months(F.col("pickup_datetime"), months)), path,
                         layouts.follow_rows(spark, path, silver, schemas.SILVER_TRIPS), schemas.SILVER_PARTITIONS,
                         month_of_date(F.col("pickup_date")).isin(months), fmt)


def quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per service and raw file: rows in, rows kept, and rows dropped by their first failed rule.

    Law: rows_in = rows_kept + the four rule columns.
    """
    stacked = union_services(conform(feeds[s], CONFORMED_FEEDS[s], keep=("source_file",))
                             for s in SILVER_SERVICES)
    reasons = stacked.select("service_type", "source_file", reject_reason().alias("reason"))
    counts = [F.count(F.lit(1)).alias("rows_in"),
              F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_kept")]
    counts += [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS]
    return reasons.groupBy("service_type", "source_file").agg(*counts)


def raw_paths(input_dir: str, services=SILVER_SERVICES) -> list[str]:
    return [f"{input_dir.rstrip('/')}/{s}_trips.parquet" for s in services]


def _raw_feeds(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {s: raw_feed(spark, input_dir, s) for s in SILVER_SERVICES}


_REJECTS_SCHEMA = T.StructType(list(schemas.COMMON_TRIPS.fields)
                               + [T.StructField("reason", T.StringType())])
_QUALITY_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("service_type", "source_file")]
    + [T.StructField(n, T.LongType()) for n in ("rows_in", "rows_kept", *REJECT_REASONS)])


# ---- queries -------------------------------------------------------------------------------

def conform_yellow(spark: SparkSession, input_dir: str) -> DataFrame:
    """The yellow feed mapped onto the common trip columns."""
    return conformed(spark, input_dir, "yellow")


def conform_green(spark: SparkSession, input_dir: str) -> DataFrame:
    return conformed(spark, input_dir, "green")


def conform_fhvhv(spark: SparkSession, input_dir: str) -> DataFrame:
    return conformed(spark, input_dir, "fhvhv")


def union_services_query(spark: SparkSession, input_dir: str) -> DataFrame:
    """The three conformed feeds stacked by column name."""
    return union_of_services(spark, input_dir)


def silver_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and store the Silver table from the raw feeds; return it read back."""
    lake = Lake.for_run(spark)
    publish_silver(spark, silver_plan(spark, input_dir), lake.silver(), raw_paths(input_dir))
    return read_silver(spark, lake.silver())


def silver_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trips Silver drops, each with the first rule it fails, stored in a quarantine table."""
    path = Lake.for_run(spark).quarantine("silver_rejects")
    tables.overwrite_table(rejected_trips(union_of_services(spark, input_dir)), path)
    return tables.read_table(spark, path, _REJECTS_SCHEMA)


def silver_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cleaning report per service and raw file, stored beside the Silver table."""
    path = Lake.for_run(spark).beside_silver("quality_report")
    tables.overwrite_table(quality_report(_raw_feeds(spark, input_dir)), path)
    return tables.read_table(spark, path, _QUALITY_SCHEMA)


def parquet_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver trips written as plain Parquet files to an export folder, then read back."""
    path = Lake.for_run(spark).export("silver_trips")
    tables.refuse_overlap(path, raw_paths(input_dir))
    tables.export_parquet(silver_plan(spark, input_dir), path)
    return spark.read.schema(schemas.SILVER_TRIPS).parquet(path)


# ---- reference SQL -------------------------------------------------------------------------

_COMMON_COLS = ", ".join(schemas.COMMON_TRIPS.fieldNames())
CONFORM_SQL = {
    s: f"SELECT {_COMMON_COLS} FROM ({sql.UNION_SERVICES_SQL}) u WHERE service_type = '{s}'"
    for s in SILVER_SERVICES
}
UNION_SERVICES_SQL = sql.UNION_SERVICES_SQL
SILVER_TRIPS_SQL = sql.with_silver("SELECT * FROM silver_trips")
SILVER_REJECTS_SQL = sql.with_silver(f"""
SELECT * FROM (
  SELECT {_COMMON_COLS}, CASE
      WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
      WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance < 0
           OR trip_distance > 200 THEN 'bad_distance'
      WHEN dropoff_datetime < pickup_datetime THEN 'ends_before_start'
      WHEN NOT ({sql.DURATION_SQL} BETWEEN 0 AND 600) THEN 'bad_duration' END AS reason
  FROM union_services)
WHERE reason IS NOT NULL
""")
PARQUET_EXPORT_SQL = SILVER_TRIPS_SQL

SILVER_QUALITY_REPORT_SQL = """
WITH conformed AS (
  SELECT CAST(tpep_pickup_datetime AS TIMESTAMP) AS p, CAST(tpep_dropoff_datetime AS TIMESTAMP) AS d,
         CAST(trip_distance AS DOUBLE) AS dist, 'yellow' AS service_type, source_file
  FROM yellow_trips
  UNION ALL
  SELECT CAST(lpep_pickup_datetime AS TIMESTAMP), CAST(lpep_dropoff_datetime AS TIMESTAMP),
         CAST(trip_distance AS DOUBLE), 'green', source_file FROM green_trips
  UNION ALL
  SELECT CAST(pickup_datetime AS TIMESTAMP), CAST(dropoff_datetime AS TIMESTAMP),
         CAST(trip_miles AS DOUBLE), 'fhvhv', source_file FROM fhvhv_trips
), reasons AS (
  SELECT service_type, source_file, CASE
      WHEN p IS NULL OR d IS NULL THEN 'missing_time'
      WHEN dist IS NULL OR isnan(dist) OR dist < 0 OR dist > 200 THEN 'bad_distance'
      WHEN d < p THEN 'ends_before_start'
      WHEN NOT (date_diff('second', date_trunc('second', p), date_trunc('second', d)) / 60.0
                BETWEEN 0 AND 600) THEN 'bad_duration' END AS reason
  FROM conformed
)
SELECT service_type, source_file, CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS rows_kept,
       CAST(count(*) FILTER (WHERE reason = 'missing_time') AS BIGINT) AS missing_time,
       CAST(count(*) FILTER (WHERE reason = 'bad_distance') AS BIGINT) AS bad_distance,
       CAST(count(*) FILTER (WHERE reason = 'ends_before_start') AS BIGINT) AS ends_before_start,
       CAST(count(*) FILTER (WHERE reason = 'bad_duration') AS BIGINT) AS bad_duration
FROM reasons GROUP BY service_type, source_file
"""
