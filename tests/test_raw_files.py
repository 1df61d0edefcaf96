"""The inventory of raw files. All files are made up for the tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from tripflow.sources.raw import raw_file_inventory


def test_inventory_lists_files_without_rows_and_odd_names(spark, tmp_path):
    files = {"yellow_tripdata_2024-06.parquet": 2, "yellow_tripdata_2024-07.parquet": 0,
             "yellow 50% +x_2024-08.parquet": 1, "yellow_resend.parquet": 3}
    for service in ("yellow", "green"):
        (tmp_path / service).mkdir()
    for name, rows in files.items():
        pq.write_table(pa.table({"fare": pa.array([1.0] * rows, pa.float64())}), tmp_path / "yellow" / name)
    found = raw_file_inventory(spark, str(tmp_path), ["yellow", "green"]).collect()
    assert {r.file_name: r.rows for r in found} == files and len(found) == len(files)
    assert all(r.bytes == (tmp_path / "yellow" / r.file_name).stat().st_size for r in found)
    assert {(r.year, r.month) for r in found} == {("2024", "06"), ("2024", "07"), ("2024", "08"), (None, None)}
