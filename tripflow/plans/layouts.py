"""Loads of files whose layout has changed: wider whole numbers and added columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.plans.bronze import BRONZE_SQL, current_layout, ingest, read_bronze
from tripflow.plans.catalog import read_registered
from tripflow.plans.gold import DAILY_REVENUE_BY_ZONE_SQL
from tripflow.plans.inputs import raw_feed
from tripflow.plans.refresh import raw_feeds, refresh, run_database
from tripflow.session import Lake
from tripflow.sources import tables


def ingest_changed(spark: SparkSession, raw: DataFrame, path: str, allow_change: bool = False,
                   fmt: str = "parquet") -> None:
    """Load ``raw`` into a Bronze table whose layout may differ, replacing months it already has.

    A layout that changes the table's needs ``allow_change``. Anything refused is refused before any
    write.
    """
    ingest(spark, raw, path, fmt=fmt, allow_change=allow_change)


def read_changed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The Bronze table at ``path`` with all its files in the current layout."""
    return tables.read_table(spark, path, schemas.bronze_schema(current_layout(spark, path, fmt)), fmt)


def _next_yellow(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/yellow_trips_next.parquet")


def bronze_schema_evolution(spark: SparkSession, input_dir: str) -> DataFrame:
    """The yellow Bronze table after a later month came with wider zone ids and a new fee."""
    path = Lake.for_run(spark).bronze("yellow")
    ingest(spark, raw_feed(spark, input_dir, "yellow"), path)
    ingest(spark, _next_yellow(spark, input_dir), path, allow_change=True)
    return read_bronze(spark, path, "yellow")


def refresh_changed_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """The registered daily Gold table after a full refresh and a second one with the next yellow month,
    whose zone ids are wider: trips of both layouts."""
    lake = Lake.for_run(spark)
    database = run_database(lake)
    refresh(spark, raw_feeds(spark, input_dir), lake, database)
    refresh(spark, {"yellow": _next_yellow(spark, input_dir)}, lake, database, allow_change=True)
    return read_registered(spark, "daily_revenue_by_zone", database)


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
WITH earlier AS ({BRONZE_SQL['yellow']}),
later AS ({BRONZE_SQL['yellow'].replace('yellow_trips', 'yellow_trips_next')})
SELECT * FROM later
UNION ALL BY NAME
SELECT * FROM earlier e WHERE NOT EXISTS (
    SELECT 1 FROM later l WHERE l.year = e.year AND l.month = e.month
        OR l.year IS NULL AND e.year IS NULL AND l.source_file = e.source_file)
"""
#: The daily table over the yellow rows of both layouts; its zone ids need 64 bits.
REFRESH_CHANGED_LAYOUT_SQL = (f"WITH both_layouts AS ({BRONZE_SCHEMA_EVOLUTION_SQL}), "
                              + DAILY_REVENUE_BY_ZONE_SQL.removeprefix("WITH ")
                              .replace("FROM yellow_trips", "FROM both_layouts").replace("AS INTEGER) AS pu_", "AS BIGINT) AS pu_")
                              .replace("AS INTEGER) AS do_", "AS BIGINT) AS do_"))
