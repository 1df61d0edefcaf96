"""Streams over small raw files: two arrivals with a restart in between must end equal to the
batch layers, late trips included."""

from __future__ import annotations

import glob
import os
import shutil

from tests.builders import raw_frame, ts
from tests.helpers import assert_same_rows
from tripflow.operators import gold
from tripflow.plans.silver import read_silver, silver_from_feeds
from tripflow.sources import tables
from tripflow import schemas
from tripflow.streaming.gold import read_streamed_gold, start_gold_stream
from tripflow.streaming.layers import start_bronze_stream, start_silver_stream


# The trips below are made up for the test.
def _trips(spark, source_file, pickups):
    return raw_frame(spark, "yellow", [
        {"tpep_pickup_datetime": ts(p), "tpep_dropoff_datetime": ts(p.replace(":00:", ":20:")),
         "PULocationID": 1 + i % 2, "DOLocationID": 3, "trip_distance": 2.0,
         "fare_amount": 8.0, "tip_amount": 1.0, "total_amount": 9.5, "source_file": source_file}
        for i, p in enumerate(pickups)])


def _land(df, folder, name, scratch):
    tmp = os.path.join(scratch, "write-" + name)
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    shutil.move(glob.glob(os.path.join(tmp, "part-*.parquet"))[0], os.path.join(folder, name))


def _empty_feeds(spark, root):
    folders = {}
    for service in ("green", "fhvhv"):
        folders[service] = os.path.join(root, service)
        os.makedirs(folders[service], exist_ok=True)
    return folders


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_silver_and_gold_streams_restart_and_count_late_trips(spark, tmp_path):
    root, scratch = str(tmp_path / "raw"), str(tmp_path / "scratch")
    folders = _empty_feeds(spark, root)
    folders["yellow"] = os.path.join(root, "yellow")
    june = _trips(spark, "yellow_tripdata_2024-06.parquet",
                  ["2024-06-10 08:00:00", "2024-06-10 08:00:00", "2024-06-11 09:00:00"])
    # A trip of June 10th 08:00 that only arrives with the July file.
    july = _trips(spark, "yellow_tripdata_2024-07.parquet",
                  ["2024-07-01 10:00:00", "2024-06-10 08:00:00"])
    silver_path, hourly_path = str(tmp_path / "silver"), str(tmp_path / "hourly")
    for name, df in (("yellow_tripdata_2024-06.parquet", june),
                     ("yellow_tripdata_2024-07.parquet", july)):
        _land(df, folders["yellow"], name, scratch)
        _run(start_silver_stream(spark, folders, silver_path, str(tmp_path / "cp_silver")))
        _run(start_gold_stream(spark, "hourly_demand_by_zone", folders, hourly_path,
                               str(tmp_path / "cp_hourly")))
    feeds = {"yellow": june.unionByName(july), "green": raw_frame(spark, "green", []),
             "fhvhv": raw_frame(spark, "fhvhv", [])}
    batch = silver_from_feeds(feeds)
    assert_same_rows(read_silver(spark, silver_path), batch.toPandas())
    hourly = read_streamed_gold(spark, hourly_path, "hourly_demand_by_zone")
    assert_same_rows(hourly, gold.hourly_demand_by_zone(batch).toPandas())
    counts = {(r.pickup_date, r.pickup_hour, r.pu_location_id): r.trips for r in hourly.collect()}
    assert counts[("2024-06-10", 8, 1)] == 1 and counts[("2024-06-10", 8, 2)] == 2


def test_bronze_stream_processes_each_file_once(spark, tmp_path):
    root, scratch = str(tmp_path / "raw"), str(tmp_path / "scratch")
    folder = os.path.join(root, "yellow")
    june = _trips(spark, "yellow_tripdata_2024-06.parquet", ["2024-06-10 08:00:00"] * 2)
    _land(june, folder, "yellow_tripdata_2024-06.parquet", scratch)
    for _ in range(2):
        _run(start_bronze_stream(spark, "yellow", folder, str(tmp_path / "bronze"),
                                 str(tmp_path / "cp")))
    back = tables.read_table(spark, str(tmp_path / "bronze"), schemas.bronze_schema(schemas.YELLOW_RAW))
    assert back.count() == 2
    assert {(r.year, r.month) for r in back.collect()} == {("2024", "06")}


def test_bronze_stream_keeps_files_open_instead_of_sorting(spark, tmp_path):
    session = spark.newSession()
    raw, bronze = str(tmp_path / "raw"), str(tmp_path / "bronze")
    _land(_trips(spark, "yellow_tripdata_2024-06.parquet", ["2024-06-03 10:00:00"]), raw,
          "yellow_tripdata_2024-06.parquet", str(tmp_path))
    start_bronze_stream(session, "yellow", raw, bronze, str(tmp_path / "progress")).awaitTermination()
    assert int(session.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0
    assert session.read.parquet(bronze).count() == 1
