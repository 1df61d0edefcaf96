"""Registering the Gold tables by name and inspecting the registration.

The tables are external: the catalog points at the stored folders. A partitioned Parquet table
only shows partitions the catalog knows, so partitions are synchronised after registering and
after every rebuild.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripflow import schemas
from tripflow.plans.gold import publish_gold, read_gold
from tripflow.plans.inputs import silver_plan
from tripflow.session import Lake

# Name of the database that holds the Gold tables.
GOLD_DATABASE = "nyc_gold"


def run_database(lake: Lake) -> str:
    """A database of its own for a separate run's lake, so that later runs leave its names alone."""
    return f"{GOLD_DATABASE}_{lake.name}"


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_gold(spark: SparkSession, lake: Lake, database: str = GOLD_DATABASE) -> None:
    """Create the database if absent and register both Gold tables over their locations.

    A table registered over another location, or with other types than it has now, is registered anew,
    which leaves its files alone.
    Running again is harmless.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in schemas.GOLD_SCHEMAS:
        schema = read_gold(spark, lake, name).schema
        partitions = ", ".join(f"`{c}`" for c in schemas.GOLD_PARTITIONS)
        location = registered_location(spark, f"`{database}`.`{name}`")
        if location is not None and (not _same_location(location, lake.gold(name)) or dict(
                spark.table(f"`{database}`.`{name}`").dtypes) != {f.name: f.dataType.simpleString() for f in schema}):
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_columns_ddl(schema)}) "
                  f"USING {lake.fmt} PARTITIONED BY ({partitions}) "
                  f"LOCATION '{_sql_text(lake.gold(name))}'")
        sync_partitions(spark, f"`{database}`.`{name}`")


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Make the catalog's partition list match the folders: new ones added, gone ones dropped."""
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def registered_location(spark: SparkSession, table: str) -> str | None:
    """Storage location of a registered table, or None when it is not registered."""
    if not spark.catalog.tableExists(table):
        return None
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    row = details.first()
    return row["data_type"] if row else None


def sync_registered(spark: SparkSession, name: str, path: str,
                    database: str = GOLD_DATABASE) -> None:
    """Synchronise a Gold table's partitions if it is registered over ``path``."""
    if not spark.catalog.databaseExists(database):
        return
    table = f"`{database}`.`{name}`"
    location = registered_location(spark, table)
    if location is not None and _same_location(location, path):
        sync_partitions(spark, table)


def _same_location(a: str, b: str) -> bool:
    """Two locations name the same folder: paths are compared without scheme and authority,
    since the catalog stores them qualified and the lake root may be written without."""
    return urlparse(a).path.rstrip("/") == urlparse(b).path.rstrip("/")


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def list_databases(spark: SparkSession) -> DataFrame:
    """Databases of the session catalog."""
    return spark.sql("SHOW DATABASES")


def read_registered(spark: SparkSession, name: str, database: str = GOLD_DATABASE) -> DataFrame:
    schema = schemas.GOLD_SCHEMAS[name]
    return spark.table(f"`{database}`.`{name}`").select(*schema.fieldNames())


def list_tables(spark: SparkSession, database: str = GOLD_DATABASE) -> DataFrame:
    """Tables registered in ``database``; temporary views of the session are left out."""
    return (spark.sql(f"SHOW TABLES IN `{database}`")
            .where("NOT isTemporary")
            .select("namespace", "tableName", "isTemporary"))


def describe_table(spark: SparkSession, name: str, database: str = GOLD_DATABASE) -> DataFrame:
    """Each column of a registered table with its type name and whether it partitions the table."""
    rows = [(c.name, c.dataType, bool(c.isPartition))
            for c in spark.catalog.listColumns(f"`{database}`.`{name}`")]
    return spark.createDataFrame(rows, "col_name string, data_type string, is_partition boolean")


# ---- queries -------------------------------------------------------------------------------

def _registered_lake(spark: SparkSession, input_dir: str) -> Lake:
    lake = Lake.for_run(spark)
    publish_gold(spark, silver_plan(spark, input_dir), lake)
    register_gold(spark, lake)
    return lake


def registered_run(spark: SparkSession, input_dir: str) -> str:
    """The database in which the Gold tables built from ``input_dir`` are registered."""
    lake = Lake.for_run(spark)
    publish_gold(spark, silver_plan(spark, input_dir), lake)
    register_gold(spark, lake, run_database(lake))
    return run_database(lake)


def register_gold_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild and register both Gold tables; return the daily table read by its name."""
    return read_registered(spark, "daily_revenue_by_zone", registered_run(spark, input_dir))


def list_gold_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    _registered_lake(spark, input_dir)
    return list_tables(spark)


def describe_gold_table(spark: SparkSession, input_dir: str) -> DataFrame:
    _registered_lake(spark, input_dir)
    return describe_table(spark, "daily_revenue_by_zone")


def registered_databases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Databases of the catalog once the Gold tables are registered."""
    _registered_lake(spark, input_dir)
    return list_databases(spark)


LIST_GOLD_TABLES_SQL = f"""
SELECT * FROM (VALUES ('{GOLD_DATABASE}', 'daily_revenue_by_zone', false),
                      ('{GOLD_DATABASE}', 'hourly_demand_by_zone', false))
    t(namespace, tableName, isTemporary)
"""
DESCRIBE_GOLD_TABLE_SQL = """
SELECT * FROM (VALUES ('pickup_date', 'string', true), ('pu_location_id', 'int', false),
                      ('service_type', 'string', true), ('trips', 'bigint', false),
                      ('revenue', 'double', false), ('avg_miles', 'double', false),
                      ('avg_duration_min', 'double', false))
    t(col_name, data_type, is_partition)
"""
