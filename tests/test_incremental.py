"""Loading raw files as they arrive: re-sent files merge file by file, and the incremental
refresh ends with the same Silver and Gold as a full rebuild."""

from __future__ import annotations

from tests.builders import raw_frame, ts
from tests.helpers import assert_same_rows
from tripflow.operators import gold
from tripflow.plans import bronze
from tripflow.plans.gold import read_gold
from tripflow.plans.refresh import refresh_arrivals, touched_months
from tripflow.plans.silver import read_silver, silver_from_feeds


# The trips below are made up for the test.
def _yellow(spark, rows):
    return raw_frame(spark, "yellow", [
        {"tpep_pickup_datetime": ts(p), "tpep_dropoff_datetime": ts(p.replace(":00:", ":15:")),
         "PULocationID": z, "DOLocationID": 3, "trip_distance": 1.5, "fare_amount": 6.0,
         "tip_amount": 0.0, "total_amount": 7.25, "source_file": f} for f, p, z in rows])


def _feeds(spark, yellow):
    return {"yellow": yellow, "green": raw_frame(spark, "green", []),
            "fhvhv": raw_frame(spark, "fhvhv", []), "fhv": raw_frame(spark, "fhv", [])}


def test_resent_files_merge_file_by_file(spark, lake):
    path = lake.bronze("yellow")
    first = _yellow(spark, [("yellow_tripdata_2024-06_resend.parquet", "2024-06-03 10:00:00", 1)] * 2)
    second = _yellow(spark, [("yellow_tripdata_2024-07_resend.parquet", "2024-07-03 10:00:00", 1)])
    bronze.ingest(spark, first, path)
    bronze.ingest(spark, second, path)
    bronze.ingest(spark, first, path)
    files = sorted(r.source_file for r in bronze.read_bronze(spark, path, "yellow").collect())
    assert files == ["yellow_tripdata_2024-06_resend.parquet"] * 2 + [
        "yellow_tripdata_2024-07_resend.parquet"]


def test_incremental_refresh_equals_full_rebuild(spark, lake):
    june = [("yellow_tripdata_2024-06.parquet", "2024-06-10 08:00:00", 1),
            ("yellow_tripdata_2024-06.parquet", "2024-06-30 23:00:00", 2),
            ("yellow_tripdata_2024-06.parquet", "2009-01-01 08:00:00", 2)]
    # July's file carries a late June trip; June's re-sent file arrives with it.
    july = [("yellow_tripdata_2024-07.parquet", "2024-07-01 09:00:00", 1),
            ("yellow_tripdata_2024-07.parquet", "2024-06-29 09:00:00", 1),
            ("yellow_tripdata_2024-06_resend.parquet", "2024-06-10 08:00:00", 1)]
    assert touched_months(spark, _feeds(spark, _yellow(spark, june)), lake) == ["2009-01", "2024-06"]
    refresh_arrivals(spark, _feeds(spark, _yellow(spark, june)), lake, database=None)
    months = refresh_arrivals(spark, _feeds(spark, _yellow(spark, july)), lake, database=None)
    assert months == ["2024-06", "2024-07"]
    everything = silver_from_feeds(_feeds(spark, _yellow(spark, june + july)))
    assert_same_rows(read_silver(spark, lake.silver()), everything.toPandas())
    assert_same_rows(read_gold(spark, lake, "daily_revenue_by_zone"),
                     gold.daily_revenue_by_zone(everything).toPandas())
    assert_same_rows(read_gold(spark, lake, "hourly_demand_by_zone"),
                     gold.hourly_demand_by_zone(everything).toPandas())
    # Loading the July landing again changes nothing.
    refresh_arrivals(spark, _feeds(spark, _yellow(spark, july)), lake, database=None)
    assert_same_rows(read_silver(spark, lake.silver()), everything.toPandas())
