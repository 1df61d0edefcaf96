"""The raw input of the queries: one table per ride service, rows tagged with their file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import CONFORMED_FEEDS, SILVER_SERVICES
from tripflow.operators.conform import conform, union_services
from tripflow.operators.cleaning import clean_trips
from tripflow.session import use_utc
from tripflow.sources.raw import read_feed_table


def raw_feed(spark: SparkSession, input_dir: str, service: str) -> DataFrame:
    use_utc(spark)
    return read_feed_table(spark, input_dir, service)


def conformed(spark: SparkSession, input_dir: str, service: str) -> DataFrame:
    return conform(raw_feed(spark, input_dir, service), CONFORMED_FEEDS[service])


def union_of_services(spark: SparkSession, input_dir: str) -> DataFrame:
    return union_services(conformed(spark, input_dir, s) for s in SILVER_SERVICES)


def silver_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver trips computed from the raw tables, without storing them."""
    return clean_trips(union_of_services(spark, input_dir))
