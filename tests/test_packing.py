"""Replacing tables and merging small files, stopped at every step. Rows are made up for the tests."""

from __future__ import annotations

import pytest

from tripflow.schemas import _struct
from tripflow.sources import files, packing, tables

from pyspark.sql import types as T

SCHEMA = _struct([("n", T.LongType()), ("day", T.StringType()), ("kind", T.StringType())])
KEYS = ("day", "kind")


class Stopped(Exception):
    pass


def _stop_after(monkeypatch, steps):
    """Let ``steps`` renames happen, then fail as a lost job would."""
    left, move = [steps], files.move

    def counted(*args):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        move(*args)

    monkeypatch.setattr(files, "move", counted)


def _rows(spark, path):
    return sorted(tuple(r) for r in tables.read_table(spark, path, SCHEMA).collect())


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


FIRST = [(i, f"2024-06-0{i % 2 + 1}", "a%b c") for i in range(8)]


def _small_files(spark, path):
    for row in FIRST[:-1]:
        tables.append_partitions(_frame(spark, [row]), path, KEYS)
    tables.append_partitions(_frame(spark, [(9, "2024-06-09", "x")]), path, KEYS)
    return sorted([*FIRST[:-1], (9, "2024-06-09", "x")])


@pytest.mark.parametrize("steps", range(3))
def test_stopped_replacement_leaves_a_whole_table(spark, tmp_path, monkeypatch, steps):
    path = str(tmp_path / "table")
    tables.overwrite_table(_frame(spark, FIRST), path, KEYS)
    with monkeypatch.context() as patch:
        _stop_after(patch, steps)
        with pytest.raises(Stopped):
            tables.overwrite_table(_frame(spark, FIRST[:1]), path, KEYS)
    assert _rows(spark, path) == (sorted(FIRST) if steps == 0 else FIRST[:1])
    tables.overwrite_table(_frame(spark, FIRST[:2]), path, KEYS)
    assert _rows(spark, path) == FIRST[:2]


def test_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    tables.overwrite_table(_frame(spark, FIRST), path, KEYS)
    with pytest.raises(Exception, match="bad row"):
        tables.overwrite_table(_frame(spark, FIRST).selectExpr("n + if(n = 5, raise_error('bad row'), 0) AS n", *KEYS),
                               path, KEYS)
    assert _rows(spark, path) == sorted(FIRST)


def test_small_files_are_merged_once(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = _small_files(spark, path)
    report = {r.day: tuple(r)[2:] for r in packing.pack_files(spark, path, SCHEMA, KEYS).collect()}
    assert report == {"2024-06-01": (4, 4, 1), "2024-06-02": (3, 3, 1), "2024-06-09": (1, 1, 1)}
    assert _rows(spark, path) == rows
    held = files.data_files(spark, path)
    again = packing.pack_files(spark, path, SCHEMA, KEYS)
    assert again.where("files_before != 1 OR files_after != 1").isEmpty() and files.data_files(spark, path) == held


def test_large_partitions_keep_several_files(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = _small_files(spark, path)
    size = max(r.bytes for r in packing.stored_files(spark, path, SCHEMA, KEYS).collect())
    counts = [r.files_after for r in packing.pack_files(spark, path, SCHEMA, KEYS, most_bytes=2 * size).collect()]
    assert max(counts) == 2 and _rows(spark, path) == rows
    held = files.data_files(spark, path)
    packing.pack_files(spark, path, SCHEMA, KEYS, most_bytes=2 * size)
    assert files.data_files(spark, path) == held


@pytest.mark.parametrize("steps", [0, 1, 4, 5, 6, 9])
def test_stopped_packing_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, steps):
    path = str(tmp_path / "table")
    rows = _small_files(spark, path)
    with monkeypatch.context() as patch:
        _stop_after(patch, steps)
        with pytest.raises(Stopped):
            packing.pack_files(spark, path, SCHEMA, KEYS)
    late = (77, "2024-06-01", "a%b c")  # arrives before the job runs again
    tables.append_partitions(_frame(spark, [late]), path, KEYS)
    packing.pack_files(spark, path, SCHEMA, KEYS)
    assert _rows(spark, path) == sorted([*rows, late])


def test_replacing_rows_first_finishes_a_stopped_packing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    _small_files(spark, path)
    with monkeypatch.context() as patch:
        _stop_after(patch, 4)
        with pytest.raises(Stopped):
            packing.pack_files(spark, path, SCHEMA, KEYS)
    tables.overwrite_table(_frame(spark, FIRST[:1]), path, KEYS)
    packing.pack_files(spark, path, SCHEMA, KEYS)
    assert _rows(spark, path) == FIRST[:1]


@pytest.mark.parametrize("steps", [0, 1])
def test_appends_by_name_happen_once(spark, tmp_path, monkeypatch, steps):
    path = str(tmp_path / "table")
    with monkeypatch.context() as patch:
        _stop_after(patch, steps)
        with pytest.raises(Stopped):
            packing.append_once(_frame(spark, FIRST), path, KEYS, "batch-0")
    for _ in range(2):
        packing.append_once(_frame(spark, FIRST), path, KEYS, "batch-0")
        packing.pack_files(spark, path, SCHEMA, KEYS)
        assert _rows(spark, path) == sorted(FIRST)
