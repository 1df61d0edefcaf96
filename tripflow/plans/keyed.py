"""The keyed order file: read it, drop rows without a key, keep one row per key, load it, and
quarantine what was dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripflow.operators.keyed import dedupe_by_key, drop_null_keys, rejected_rows
from tripflow.session import Lake
from tripflow.sources import tables
from tripflow.sources.csv import read_keyed_csv, read_with_damage, write_keyed_csv

KEY = ("CustomerID",)
REJECTS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                               ("CustomerID", "Name", "Amount", "OrderDate", "reason")])


def read_orders_csv(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    return read_keyed_csv(spark, path, infer_types=infer_types)


def clean_load(spark: SparkSession, csv_path: str, target: str, multi_line: bool = False) -> DataFrame:
    """Read with inferred types, drop NULL keys, keep one row per key, overwrite ``target``."""
    orders = read_keyed_csv(spark, csv_path, multi_line=multi_line)
    tables.refuse_overlap(target, [csv_path])
    tables.overwrite_table(dedupe_by_key(orders, KEY), target)
    return spark.read.schema(orders.schema).parquet(target)


def damaged_load(spark: SparkSession, csv_path: str, target: str, quarantine: str) -> DataFrame:
    """Load a file some of whose lines have too many or too few fields.

    Those lines go to the table ``quarantine``, which is returned: the key columns of the line, its name
    and the ``reason``. The sound lines are written to ``<quarantine>_sound`` as a file of their own and
    loaded from there, so a damaged line can affect neither the rows nor the types of the others.
    """
    tables.refuse_overlap(target, [csv_path])
    lines = read_with_damage(spark, csv_path)
    damaged = lines.where("reason IS NOT NULL").select(*KEY, "Name", "reason")
    tables.overwrite_table(damaged, quarantine)
    write_keyed_csv(lines.where("reason IS NULL").drop("reason"), f"{quarantine}_sound")
    clean_load(spark, f"{quarantine}_sound", target, multi_line=True)
    return tables.read_table(spark, quarantine, damaged.schema)


def _orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/customer_orders.parquet")


def drop_null_keys_query(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order rows with a CustomerID; other fields may be empty."""
    return drop_null_keys(_orders(spark, input_dir), KEY)


def dedupe_by_key_query(spark: SparkSession, input_dir: str) -> DataFrame:
    """One whole order row per CustomerID, compared as exact text."""
    return dedupe_by_key(_orders(spark, input_dir), KEY)


def csv_rejected_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows the key cleaning drops, with their reason, stored in a quarantine table."""
    path = Lake.for_run(spark).quarantine("customer_orders_rejects")
    tables.overwrite_table(rejected_rows(_orders(spark, input_dir), KEY), path)
    return tables.read_table(spark, path, REJECTS_SCHEMA)


_SURVIVOR_ORDER = ("Name IS NULL, Name, Amount IS NULL, Amount, OrderDate IS NULL, OrderDate")
DROP_NULL_KEYS_SQL = "SELECT * FROM customer_orders WHERE CustomerID IS NOT NULL"
DEDUPE_BY_KEY_SQL = f"""
SELECT CustomerID, Name, Amount, OrderDate FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY {_SURVIVOR_ORDER}) AS rn
  FROM customer_orders WHERE CustomerID IS NOT NULL)
WHERE rn = 1
"""
CSV_REJECTED_ROWS_SQL = f"""
SELECT CustomerID, Name, Amount, OrderDate, 'missing_key' AS reason
FROM customer_orders WHERE CustomerID IS NULL
UNION ALL
SELECT CustomerID, Name, Amount, OrderDate, 'duplicate_key' FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY {_SURVIVOR_ORDER}) AS rn
  FROM customer_orders WHERE CustomerID IS NOT NULL)
WHERE rn > 1
"""
