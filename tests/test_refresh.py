"""Refreshes with changed layouts, checked row counts and withdrawn files, on trips made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import raw_frame, ts
from tests.helpers import assert_matches_sql, assert_same_rows, duck
from tripflow.operators import gold
from tripflow.plans import analytics, refresh
from tripflow.plans.bronze import read_bronze
from tripflow.plans.catalog import read_registered
from tripflow.plans.gold import read_gold
from tripflow.plans.silver import read_silver, silver_from_feeds
from tripflow.sources import files
from tripflow.sources.tables import SchemaMismatchError

JUNE, JULY, RESENT = (f"yellow_tripdata_2024-{m}.parquet" for m in ("06", "07", "06_resend"))


def _yellow(spark, rows):
    return raw_frame(spark, "yellow", [
        {"tpep_pickup_datetime": ts(p), "tpep_dropoff_datetime": ts(p), "PULocationID": z, "DOLocationID": 3,
         "trip_distance": 1.5, "fare_amount": 6.0, "tip_amount": 0.0, "total_amount": 7.25, "source_file": f}
        for f, p, z in rows])


def _feeds(spark, rows):
    return {"yellow": _yellow(spark, rows)} | {s: raw_frame(spark, s, []) for s in ("green", "fhvhv", "fhv")}


TRIPS = [(JUNE, "2024-06-10 08:00:00", 1), (JUNE, "2024-06-10 09:00:00", 2), (JULY, "2024-07-01 09:00:00", 1),
         (JULY, "2024-06-10 10:00:00", 2), (JULY, "2009-01-01 08:00:00", 2), (RESENT, "2024-07-01 09:00:00", 1)]


def _assert_layers(spark, lake, database, feeds):
    silver = silver_from_feeds(feeds)
    assert_same_rows(read_silver(spark, lake.silver()), silver.toPandas())
    for name, build in gold.GOLD_BUILDERS.items():
        assert_same_rows(read_gold(spark, lake, name), build(silver).toPandas())
    assert_same_rows(read_registered(spark, "daily_revenue_by_zone", database),
                     gold.daily_revenue_by_zone(silver).toPandas())


def test_changed_layout_needs_permission_and_reaches_gold(spark, lake):
    old = _feeds(spark, TRIPS)
    counts = refresh.refresh(spark, old, lake, "layouts")
    assert [tuple(c)[2:] for c in counts if c.table_name in ("yellow", "trips")] == [(6, 0, 6, 6)] * 2
    wide = [F.col(c).cast("bigint").alias(c) if c.endswith("LocationID") else F.col(c) for c in old["yellow"].columns]
    september = "yellow_tripdata_2024-09.parquet"
    new = _yellow(spark, [(september, "2024-09-02 10:00:00", 5)]).select(*wide).withColumn(
        "PULocationID", F.lit(5_000_000_001)).withColumn("zone_entry_fee", F.lit(2.5))
    before = files.data_files(spark, lake.root)
    with pytest.raises(SchemaMismatchError):
        refresh.refresh(spark, {"green": old["green"], "yellow": new}, lake, "layouts")
    assert files.data_files(spark, lake.root) == before
    both = old | {"yellow": old["yellow"].select(*wide).unionByName(new, allowMissingColumns=True)}
    for _ in range(2):
        refresh.refresh(spark, {"yellow": new}, lake, "layouts", allow_change=True)
        _assert_layers(spark, lake, "layouts", both)
    assert dict(read_registered(spark, "daily_revenue_by_zone", "layouts").dtypes)["pu_location_id"] == "bigint"
    refresh.refresh(spark, old, lake, "layouts")
    _assert_layers(spark, lake, "layouts", both)


def test_lost_rows_stop_the_refresh(spark, lake, monkeypatch):
    monkeypatch.setattr(refresh, "publish_silver", lambda spark, silver, *rest: publish(spark, silver.limit(2), *rest))
    from tripflow.plans.silver import publish_silver as publish
    with pytest.raises(refresh.LostRowsError, match="silver table trips holds 2 trips of 6"):
        refresh.refresh(spark, _feeds(spark, TRIPS), lake, "lost")
    assert not files.exists(spark, lake.gold("daily_revenue_by_zone"))


@pytest.mark.parametrize("stopped_by", [None, "drop_rows", "register_gold"])
def test_withdrawn_file_leaves_every_layer(spark, lake, monkeypatch, stopped_by):
    refresh.refresh(spark, _feeds(spark, TRIPS), lake, "withdrawn")
    assert refresh.withdraw_file(spark, lake, "yellow", "other.parquet", "withdrawn") == []
    if stopped_by:
        with monkeypatch.context() as patch:
            patch.setattr(refresh, stopped_by, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                refresh.withdraw_file(spark, lake, "yellow", JULY, "withdrawn")
    for file in (JULY, RESENT):
        refresh.withdraw_file(spark, lake, "yellow", file, "withdrawn")
        left = [t for t in TRIPS if t[0] not in ((JULY,) if file == JULY else (JULY, RESENT))]
        _assert_layers(spark, lake, "withdrawn", _feeds(spark, left))
        assert read_bronze(spark, lake.bronze("yellow"), "yellow").count() == len(left)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_column_profile(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(analytics.raw_column_profile(spark, tables), duck(tables), analytics.RAW_COLUMN_PROFILE_SQL)
