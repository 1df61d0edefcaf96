"""Bronze loads of changed layouts, on rows made up for the tests."""

import pytest

from tests.helpers import assert_matches_sql, duck
from tripflow.plans import layouts
from tripflow.sources.layouts import folder_layout
from tripflow.sources.tables import SchemaMismatchError

OLD, NEW = "y_2024-07.parquet", "y_2024-08.parquet"


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_wider_month_joins_the_stored_table(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(layouts.bronze_schema_evolution(spark, tables), duck(tables),
                       layouts.BRONZE_SCHEMA_EVOLUTION_SQL)


def test_changes_need_permission_and_keep_values(spark, tmp_path):
    path = str(tmp_path / "bronze")
    old = spark.createDataFrame([(1, OLD), (1, OLD)], "zone int, source_file string")
    new = spark.createDataFrame([(2**40, 0.5, NEW)], "zone long, fee double, source_file string")
    text = spark.createDataFrame([("7", NEW)], "zone string, source_file string")

    def stored():
        return sorted((r.zone, r.month) for r in layouts.read_changed(spark, path).collect())

    layouts.ingest_changed(spark, old, path)
    with pytest.raises(SchemaMismatchError):
        layouts.ingest_changed(spark, new, path)
    with pytest.raises(SchemaMismatchError):
        layouts.ingest_changed(spark, text, path, allow_change=True)
    assert stored() == [(1, "07"), (1, "07")]
    for _ in range(2):
        layouts.ingest_changed(spark, new, path, allow_change=True)
        assert stored() == [(1, "07"), (1, "07"), (2**40, "08")]
    layouts.ingest_changed(spark, old.limit(1), path)
    assert stored() == [(1, "07"), (2**40, "08")]


def test_folder_of_files_in_two_layouts(spark, tmp_path):
    folder = str(tmp_path / "raw")
    spark.createDataFrame([(1, "a")], "zone int, note string").coalesce(1).write.parquet(folder + "/june")
    spark.createDataFrame([(2**40, 0.5)], "ZONE long, fee double").coalesce(1).write.parquet(folder + "/july")
    declared = spark.createDataFrame([], "zone int, note string").schema
    layout = folder_layout(spark, folder, declared)
    rows = spark.read.schema(layout).parquet(folder + "/*").collect()
    assert sorted((r.zone, r.note, r.fee) for r in rows) == [(1, "a", None), (2**40, None, 0.5)]
