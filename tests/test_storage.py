"""Bronze, Silver and Gold storage behaviour: period tags, month replacement, schema checks,
overlap refusal, empty tables and catalog registration."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import raw_frame, ts
from tripflow import schemas
from tripflow.plans import bronze, catalog, silver
from tripflow.plans.gold import publish_gold
from tripflow.sources import tables
from tripflow.sources.tables import OverlappingPathError, SchemaMismatchError


# The trips below are made up for the test.
def _yellow(spark, files_and_pickups):
    return raw_frame(spark, "yellow", [
        {"tpep_pickup_datetime": ts(p), "tpep_dropoff_datetime": ts(p), "PULocationID": 1,
         "DOLocationID": 2, "trip_distance": 1.0, "fare_amount": 5.0, "tip_amount": 0.0,
         "total_amount": 5.0, "source_file": f} for f, p in files_and_pickups])


def test_period_comes_from_file_name_and_stays_text(spark, lake):
    raw = _yellow(spark, [("yellow_tripdata_2024-06.parquet", "2023-12-31 23:00:00"),
                          ("yellow_extra.parquet", "2024-06-02 10:00:00"),
                          ("yellow_tripdata_2024-07_resend.parquet", "2024-07-02 10:00:00")])
    bronze.ingest(spark, raw, lake.bronze("yellow"))
    back = bronze.read_bronze(spark, lake.bronze("yellow"), "yellow")
    assert dict(back.dtypes)["year"] == "string" and dict(back.dtypes)["month"] == "string"
    got = sorted((r.source_file, r.year, r.month) for r in back.collect())
    assert got == [("yellow_extra.parquet", None, None),
                   ("yellow_tripdata_2024-06.parquet", "2024", "06"),
                   ("yellow_tripdata_2024-07_resend.parquet", None, None)]


def test_rerun_replaces_months_and_append_doubles(spark, lake):
    raw = _yellow(spark, [("yellow_tripdata_2024-06.parquet", "2024-06-02 10:00:00")] * 3)
    path = lake.bronze("yellow")
    bronze.ingest(spark, raw, path)
    bronze.ingest(spark, raw, path)
    assert bronze.read_bronze(spark, path, "yellow").count() == 3
    bronze.ingest(spark, raw, path, mode="append")
    assert bronze.read_bronze(spark, path, "yellow").count() == 6


def test_july_after_june_leaves_june(spark, lake):
    path = lake.bronze("yellow")
    bronze.ingest(spark, _yellow(spark, [("yellow_tripdata_2024-06.parquet", "2024-06-02 10:00:00")]), path)
    bronze.ingest(spark, _yellow(spark, [("yellow_tripdata_2024-07.parquet", "2024-07-02 10:00:00")] * 2), path)
    months = sorted((r.month, r["count"]) for r in
                    bronze.read_bronze(spark, path, "yellow").groupBy("month").count().collect())
    assert months == [("06", 1), ("07", 2)]


def test_mismatched_append_is_refused_before_any_write(spark, lake):
    path = lake.bronze("yellow")
    bronze.ingest(spark, _yellow(spark, [("yellow_tripdata_2024-06.parquet", "2024-06-02 10:00:00")]), path)
    fhv = raw_frame(spark, "fhv", [{"dispatching_base_num": "B1",
                                    "pickup_datetime": ts("2024-06-03 10:00:00"),
                                    "source_file": "fhv_tripdata_2024-06.parquet"}])
    with pytest.raises(SchemaMismatchError, match="PUlocationID|dispatching_base_num"):
        bronze.ingest(spark, fhv, path, mode="append")
    wrong_type = _yellow(spark, [("yellow_tripdata_2024-06.parquet", "2024-06-02 10:00:00")]) \
        .withColumn("PULocationID", F.col("PULocationID").cast("bigint"))
    with pytest.raises(SchemaMismatchError, match="PULocationID"):
        bronze.ingest(spark, wrong_type, path, mode="append")
    assert bronze.read_bronze(spark, path, "yellow").count() == 1


def test_empty_input_leaves_readable_tables(spark, lake):
    empty = _yellow(spark, []).limit(0)
    bronze.ingest(spark, empty, lake.bronze("yellow"))
    back = bronze.read_bronze(spark, lake.bronze("yellow"), "yellow")
    assert back.count() == 0
    assert back.schema == schemas.bronze_schema(schemas.YELLOW_RAW)
    feeds = {"yellow": empty, "green": raw_frame(spark, "green", []),
             "fhvhv": raw_frame(spark, "fhvhv", [])}
    silver.publish_silver(spark, silver.silver_from_feeds(feeds), lake.silver())
    s = silver.read_silver(spark, lake.silver())
    assert s.count() == 0 and s.schema == schemas.SILVER_TRIPS


def _feeds(spark, pickups):
    return {"yellow": _yellow(spark, [("yellow_tripdata_2024-06.parquet", p) for p in pickups]),
            "green": raw_frame(spark, "green", []), "fhvhv": raw_frame(spark, "fhvhv", [])}


def test_silver_rebuild_drops_old_dates(spark, lake):
    silver.publish_silver(spark, silver.silver_from_feeds(
        _feeds(spark, ["2024-06-01 10:00:00", "2024-06-02 10:00:00"])), lake.silver())
    silver.publish_silver(spark, silver.silver_from_feeds(
        _feeds(spark, ["2024-06-02 10:00:00"])), lake.silver())
    dates = {r.pickup_date for r in silver.read_silver(spark, lake.silver()).collect()}
    assert dates == {"2024-06-02"}


def test_overlapping_target_is_refused(spark, lake):
    with pytest.raises(OverlappingPathError):
        tables.refuse_overlap(lake.root + "/silver", [lake.root + "/silver/trips/x.parquet"])
    with pytest.raises(OverlappingPathError):
        tables.refuse_overlap("file:" + lake.root, [lake.root])
    tables.refuse_overlap(lake.root + "/silver2", [lake.root + "/silver"])


def test_month_rebuild_leaves_other_months(spark, lake):
    silver.publish_silver(spark, silver.silver_from_feeds(
        _feeds(spark, ["2024-06-15 10:00:00", "2024-07-01 10:00:00"])), lake.silver())
    new = silver.silver_from_feeds(_feeds(spark, ["2024-07-01 10:00:00", "2024-07-01 11:00:00",
                                                  "2024-06-20 10:00:00"]))
    for _ in range(2):
        silver.rebuild_months(spark, new, lake.silver(), ["2024-07"])
    dates = sorted(r.pickup_date for r in silver.read_silver(spark, lake.silver()).collect())
    assert dates == ["2024-06-15", "2024-07-01", "2024-07-01"]


def test_registration_twice_then_new_dates_visible(spark, lake):
    db = "gold_test"
    publish_gold(spark, silver.silver_from_feeds(_feeds(spark, ["2024-06-01 10:00:00"])), lake)
    catalog.register_gold(spark, lake, db)
    catalog.register_gold(spark, lake, db)
    assert catalog.read_registered(spark, "daily_revenue_by_zone", db).count() == 1
    publish_gold(spark, silver.silver_from_feeds(
        _feeds(spark, ["2024-06-05 10:00:00", "2024-06-06 10:00:00"])), lake)
    catalog.sync_partitions(spark, f"{db}.daily_revenue_by_zone")
    dates = {r.pickup_date for r in catalog.read_registered(spark, "daily_revenue_by_zone", db).collect()}
    assert dates == {"2024-06-05", "2024-06-06"}
    assert db in {r.namespace for r in catalog.list_databases(spark).collect()}
    names = sorted(r.tableName for r in catalog.list_tables(spark, db).collect())
    assert names == ["daily_revenue_by_zone", "hourly_demand_by_zone"]
    described = {r.col_name: (r.data_type, r.is_partition)
                 for r in catalog.describe_table(spark, "daily_revenue_by_zone", db).collect()}
    assert described["pickup_date"] == ("string", True)
    assert described["trips"] == ("bigint", False)


def test_months_with_different_integer_widths_read_together(spark, tmp_path):
    from tripflow.sources.raw import read_raw_folder
    folder = tmp_path / "yellow"
    june = _yellow(spark, [("yellow_tripdata_2024-06.parquet", "2024-06-02 10:00:00")])
    july = _yellow(spark, [("yellow_tripdata_2024-07.parquet", "2024-07-02 10:00:00")]) \
        .withColumn("PULocationID", F.col("PULocationID").cast("bigint"))
    june.coalesce(1).write.parquet(str(folder / "june"))
    july.coalesce(1).write.parquet(str(folder / "july"))
    wide = schemas.widen_integers(schemas.YELLOW_RAW)
    rows = (read_raw_folder(spark, str(folder / "*"), wide)
            .select("source_file", "PULocationID").collect())
    assert sorted((r.source_file, r.PULocationID) for r in rows) == [
        ("yellow_tripdata_2024-06.parquet", 1), ("yellow_tripdata_2024-07.parquet", 1)]
