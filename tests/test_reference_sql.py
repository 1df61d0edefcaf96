"""Each query against the reference SQL that states its result, on the smallest tables and on
the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql, duck
from tripflow.plans import analytics, bronze, catalog, gold, keyed, refresh, reports, silver

CASES = {
    "conform_yellow": (silver.conform_yellow, silver.CONFORM_SQL["yellow"]),
    "conform_green": (silver.conform_green, silver.CONFORM_SQL["green"]),
    "conform_fhvhv": (silver.conform_fhvhv, silver.CONFORM_SQL["fhvhv"]),
    "union_services": (silver.union_services_query, silver.UNION_SERVICES_SQL),
    "silver_trips": (silver.silver_trips, silver.SILVER_TRIPS_SQL),
    "silver_rejects": (silver.silver_rejects, silver.SILVER_REJECTS_SQL),
    "silver_quality_report": (silver.silver_quality_report, silver.SILVER_QUALITY_REPORT_SQL),
    "parquet_export": (silver.parquet_export, silver.PARQUET_EXPORT_SQL),
    "daily_revenue_by_zone": (gold.daily_revenue_by_zone, gold.DAILY_REVENUE_BY_ZONE_SQL),
    "hourly_demand_by_zone": (gold.hourly_demand_by_zone, gold.HOURLY_DEMAND_BY_ZONE_SQL),
    "revenue_by_day": (reports.revenue_by_day, reports.REVENUE_BY_DAY_SQL),
    "demand_by_hour": (reports.demand_by_hour, reports.DEMAND_BY_HOUR_SQL),
    "top_zones_by_revenue": (reports.top_zones_by_revenue, reports.TOP_ZONES_BY_REVENUE_SQL),
    "bronze_yellow": (bronze.bronze_yellow, bronze.BRONZE_SQL["yellow"]),
    "bronze_green": (bronze.bronze_green, bronze.BRONZE_SQL["green"]),
    "bronze_fhvhv": (bronze.bronze_fhvhv, bronze.BRONZE_SQL["fhvhv"]),
    "bronze_fhv": (bronze.bronze_fhv, bronze.BRONZE_SQL["fhv"]),
    "bronze_append_rerun": (bronze.bronze_append_rerun, bronze.BRONZE_APPEND_RERUN_SQL),
    "append_schema_check": (bronze.append_schema_check, bronze.BRONZE_SQL["yellow"]),
    "register_gold_tables": (catalog.register_gold_tables, gold.DAILY_REVENUE_BY_ZONE_SQL),
    "list_gold_tables": (catalog.list_gold_tables, catalog.LIST_GOLD_TABLES_SQL),
    "describe_gold_table": (catalog.describe_gold_table, catalog.DESCRIBE_GOLD_TABLE_SQL),
    "full_refresh": (refresh.full_refresh, gold.DAILY_REVENUE_BY_ZONE_SQL),
    "drop_null_keys": (keyed.drop_null_keys_query, keyed.DROP_NULL_KEYS_SQL),
    "dedupe_by_key": (keyed.dedupe_by_key_query, keyed.DEDUPE_BY_KEY_SQL),
    "csv_rejected_rows": (keyed.csv_rejected_rows, keyed.CSV_REJECTED_ROWS_SQL),
}
for _name in ("od_matrix_monthly", "top_zones_per_day", "rolling_7day_zone_revenue",
              "zone_net_flow", "peak_hour_by_zone", "revenue_rollup", "monthly_zone_summary",
              "revenue_day_over_day", "speed_by_hour", "fhvhv_wait_times", "fhvhv_license_share",
              "fhvhv_driver_pay_share", "shared_ride_match_rate", "fhv_base_activity",
              "tip_rate_by_payment_type", "fhvhv_zero_total_audit", "late_trip_report",
              "duplicate_trip_report", "layer_reconciliation", "accessible_ride_match_rate",
              "recorded_time_gap"):
    CASES[_name] = (getattr(analytics, _name), getattr(analytics, _name.upper() + "_SQL"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf_small, name):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, sf_small), duck(sf_small), sql)


ODD_CASES = ["silver_trips", "silver_rejects", "silver_quality_report", "daily_revenue_by_zone", "hourly_demand_by_zone",
             "top_zones_by_revenue", "bronze_green", "bronze_fhv", "dedupe_by_key",
             "csv_rejected_rows", "drop_null_keys", "duplicate_trip_report", "fhv_base_activity",
             "tip_rate_by_payment_type", "late_trip_report", "revenue_rollup", "zone_net_flow"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, odd_dir), duck(odd_dir), sql)
