"""Keyed CSV reading and cleaning: types, exact text, one row per key, and the rejected rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.plans import keyed as keyed_plan
from tripflow.operators.keyed import dedupe_by_key, drop_null_keys, rejected_rows
from tripflow.plans.keyed import clean_load
from tripflow.sources.csv import read_keyed_csv, write_keyed_csv

# Made-up order lines for the test, with blanks, quotes, commas and non-ASCII letters.
CSV_TEXT = (
    "CustomerID,Name,Amount,OrderDate\n"
    "1,a,10.5,2024-06-01\n"
    "1,b,20.0,2024-06-02\n"
    ",c,5.0,2024-06-03\n"
    "2,,7.25,2024-06-04\n"
    '3,"  Ünïcode, ""quoted"" ",1.2345,2019-01-31\n'
    "3,z,-4.0,\n"
)


def _write(tmp_path):
    folder = tmp_path / "orders"
    folder.mkdir(exist_ok=True)
    (folder / "orders.csv").write_text(CSV_TEXT, encoding="utf-8")
    return str(folder)


def test_inferred_and_text_reads(spark, tmp_path):
    path = _write(tmp_path)
    typed = read_keyed_csv(spark, path, infer_types=True)
    assert typed.dtypes == [("CustomerID", "int"), ("Name", "string"), ("Amount", "double"),
                            ("OrderDate", "date")]
    text = read_keyed_csv(spark, path, infer_types=False)
    assert all(t == "string" for _, t in text.dtypes)
    names = [r.Name for r in text.orderBy("Amount").collect()]
    assert '  Ünïcode, "quoted" ' in names and None in names


def test_csv_round_trip_is_exact(spark, tmp_path):
    text = read_keyed_csv(spark, _write(tmp_path), infer_types=False)
    out = str(tmp_path / "again")
    write_keyed_csv(text, out)
    again = read_keyed_csv(spark, out, infer_types=False)
    assert text.exceptAll(again).isEmpty() and again.exceptAll(text).isEmpty()


def test_clean_load_keeps_one_row_per_key(spark, tmp_path):
    loaded = clean_load(spark, _write(tmp_path), str(tmp_path / "target"))
    rows = {r.CustomerID: r for r in loaded.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].Name == "a" and rows[2].Name is None
    assert rows[3].OrderDate == dt.date(2019, 1, 31)
    assert clean_load(spark, _write(tmp_path), str(tmp_path / "target")).count() == 3


def test_rejected_rows_complete_the_input(spark, tmp_path):
    text = read_keyed_csv(spark, _write(tmp_path), infer_types=False)
    # Exact repeats and a very frequent key.
    hot = spark.createDataFrame([("9", "h", "1.0", "2024-01-01")] * 50
                                + [("9", "h2", "2.0", "2024-01-02")] * 3, text.schema)
    data = text.unionByName(text.where(F.col("CustomerID") == "1")).unionByName(hot)
    kept = dedupe_by_key(data, ["CustomerID"])
    rejects = rejected_rows(data, ["CustomerID"])
    assert kept.count() == data.where(F.col("CustomerID").isNotNull()).select("CustomerID").distinct().count()
    rebuilt = kept.unionByName(rejects.drop("reason"))
    assert rebuilt.exceptAll(data).isEmpty() and data.exceptAll(rebuilt).isEmpty()
    reasons = {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()}
    assert reasons["missing_key"] == 1
    assert drop_null_keys(data, ["CustomerID"]).count() == data.count() - 1


def test_damaged_lines_are_set_aside(spark, tmp_path):
    # Lines made up for the test: breaks, commas and quotes in names, one field too many, fields missing.
    path = tmp_path / "orders.csv"
    path.write_text('CustomerID,Name,Amount,OrderDate\n1,"A, ""x""\nB",2.5,2024-06-01\n2, C ,,2024-06-01,x\n'
                    '3,"D,\n""E"""\n4,F,1.5,\n,G,1,2024-06-02\n5\n')
    damaged = keyed_plan.damaged_load(spark, str(path), str(tmp_path / "orders"), str(tmp_path / "damaged"))
    assert sorted(map(tuple, damaged.collect())) == [
        ("2", " C ", "too_many_fields"), ("3", 'D,\n"E"', "too_few_fields"), ("5", None, "too_few_fields")]
    loaded = spark.read.parquet(str(tmp_path / "orders"))
    assert sorted((r.CustomerID, r.Name, r.Amount) for r in loaded.collect()) == [(1, 'A, "x"\nB', 2.5), (4, "F", 1.5)]
    assert dict(loaded.dtypes)["CustomerID"] == "int"


def test_rows_with_nan_keys_are_rejected(spark):
    rows = spark.createDataFrame([(float("nan"), 1), (None, 2), (1.0, 3)], "key double, n int")
    assert sorted(r.n for r in rejected_rows(rows, ["key"]).collect()) == [1, 2]
