"""Gold: the daily revenue and hourly demand tables, each replaced as a whole and partitioned by
pickup date and service.

Aggregated rows are few (dates x zones x services, whatever the trip volume), so they are
hash-repartitioned by the partition columns before the write: each Gold partition is then
written by one task as one file, and the partitions are spread over the shuffle's tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.operators.gold import GOLD_BUILDERS
from tripflow.plans import sql
from tripflow.plans.inputs import silver_plan
from tripflow.session import Lake
from tripflow.sources import layouts, tables


def publish_gold(spark: SparkSession, silver: DataFrame, lake: Lake,
                 names: Iterable[str] = tuple(GOLD_BUILDERS), inputs: Iterable[str] = ()) -> None:
    """Rebuild the named Gold tables from ``silver`` and make the new partitions visible."""
    from tripflow.plans.catalog import sync_registered
    for name in names:
        path = lake.gold(name)
        tables.refuse_overlap(path, inputs)
        store_gold(spark, GOLD_BUILDERS[name](silver), lake, name)
        sync_registered(spark, name, path)


def store_gold(spark: SparkSession, table: DataFrame, lake: Lake, name: str) -> None:
    """Replace a whole Gold table by the rows of ``table``."""
    path = lake.gold(name)
    layouts.follow_rows(spark, path, table, schemas.GOLD_SCHEMAS[name])
    tables.overwrite_table(table.repartition(write_tasks(spark), *schemas.GOLD_PARTITIONS), path,
                           schemas.GOLD_PARTITIONS, lake.fmt)


def write_tasks(spark: SparkSession) -> int:
    # A fixed count keeps the write spread over many tasks even when the aggregate is small;
    # hashing on the partition columns still sends each Gold partition to a single task.
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_gold(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return layouts.read_table(spark, lake.gold(name), schemas.GOLD_SCHEMAS[name], lake.fmt)


def gold_plan(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """The rows of one Gold table computed from the raw feeds, without storing them."""
    return GOLD_BUILDERS[name](silver_plan(spark, input_dir))


def gold_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Rebuild one Gold table from the raw feeds through Silver; return it read back."""
    lake = Lake.for_run(spark)
    publish_gold(spark, silver_plan(spark, input_dir), lake, [name])
    return read_gold(spark, lake, name)


def daily_revenue_by_zone(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trips, revenue, mean miles and mean minutes per pickup date, pickup zone and service."""
    return gold_table(spark, input_dir, "daily_revenue_by_zone")


def hourly_demand_by_zone(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trips per pickup date, hour of day, pickup zone and service."""
    return gold_table(spark, input_dir, "hourly_demand_by_zone")


DAILY_REVENUE_BY_ZONE_SQL = sql.with_silver(sql.DAILY_REVENUE_BY_ZONE_SQL)
HOURLY_DEMAND_BY_ZONE_SQL = sql.with_silver(sql.HOURLY_DEMAND_BY_ZONE_SQL)
