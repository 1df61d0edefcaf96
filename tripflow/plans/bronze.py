"""Bronze ingest: raw rows of each feed stored as they are, partitioned by file year and month.

By default the months being loaded replace the same months already stored, so a rerun, or a
rerun after a stop part-way, leaves each month exactly once. Files whose name gives no month
(re-sent files) share one partition; there the incoming files replace the stored rows of the same
files and rows of other files stay. ``mode="append"`` adds the rows again instead, as a plain
daily append would. Either way the incoming columns are compared with the stored table before
anything is written. A changed layout (wider whole numbers, added columns) is taken only when asked
for; files in an older layout of the table always fit. Rows of re-sent files are also kept beside the table, a partition for each file,
so that their shared partition is never the only copy of rows that a load reads and rewrites.

No shuffle is needed: the rows of one raw file are stored together, so each task writes the
files of one month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import schemas
from tripflow.feeds import SERVICES
from tripflow.operators.bronze import tag_file_period
from tripflow.plans.inputs import raw_feed
from tripflow.session import Lake, keep_files_open
from tripflow.sources import layouts, tables
from tripflow.sources.tables import SchemaMismatchError

MODES = ("replace", "append")


def ingest(spark: SparkSession, raw: DataFrame, path: str, mode: str = "replace",
           fmt: str = "parquet", allow_change: bool = False) -> None:
    """Tag ``raw`` with its file period and store it in the Bronze table at ``path``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    keep_files_open(spark)
    stored = current_layout(spark, path, fmt)
    layout = layout_for(spark, raw, path, fmt, allow_change)
    if allow_change and (stored is None or layout.simpleString() != stored.simpleString()):
        layouts.record_layout(spark, path, layout)
    store_tagged(spark, tag_file_period(layouts.aligned(raw, layout)), path, mode, fmt)


def current_layout(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """Data columns of the Bronze table at ``path``: as last recorded, else as stored."""
    return layouts.recorded_layout(spark, path) or tables.stored_schema(spark, path, schemas.PERIOD_COLUMNS, fmt)


def layout_for(spark: SparkSession, raw: DataFrame, path: str, fmt: str = "parquet",
               allow_change: bool = False) -> T.StructType:
    """The layout in which the Bronze table at ``path`` can take ``raw``; SchemaMismatchError, before
    anything is written, if it can't or may not."""
    if not allow_change and layouts.recorded_layout(spark, path) is None:
        tables.check_columns(spark, raw, path, schemas.PERIOD_COLUMNS, fmt)
        return raw.schema
    return layouts.layout_with(spark, path, current_layout(spark, path, fmt), raw.schema, allow_change)


def store_tagged(spark: SparkSession, tagged: DataFrame, path: str, mode: str = "replace",
                 fmt: str = "parquet") -> None:
    """Store rows that carry their file period and whose columns have been checked."""
    resent, resent_path = tagged.where(F.col("year").isNull()), path.rstrip("/") + "_resent"
    has_resent = not resent.isEmpty()
    if mode == "append":
        if has_resent:
            tables.append_partitions(resent, resent_path, ["source_file"], fmt)
        tables.append_partitions(tagged, path, schemas.PERIOD_COLUMNS, fmt)
        return
    if has_resent:
        tables.replace_partitions(resent, resent_path, ["source_file"], fmt)
        tagged = (tagged.where(F.col("year").isNotNull())
                  .unionByName(tables.read_table(spark, resent_path, tagged.schema, fmt)))
    tables.replace_partitions(tagged, path, schemas.PERIOD_COLUMNS, fmt)


def read_bronze(spark: SparkSession, path: str, service: str, fmt: str = "parquet") -> DataFrame:
    """A service's Bronze table, all files in its current layout."""
    layout = layouts.recorded_layout(spark, path) or schemas.RAW_SCHEMAS[service]
    return tables.read_table(spark, path, schemas.bronze_schema(layout), fmt)


def ingest_all(spark: SparkSession, raw: dict[str, DataFrame], lake: Lake,
               mode: str = "replace", services=SERVICES) -> None:
    for service in services:
        ingest(spark, raw[service], lake.bronze(service), mode, lake.fmt)


def _bronze_query(spark: SparkSession, input_dir: str, service: str) -> DataFrame:
    lake = Lake.for_run(spark)
    ingest(spark, raw_feed(spark, input_dir, service), lake.bronze(service))
    return read_bronze(spark, lake.bronze(service), service)


def bronze_yellow(spark: SparkSession, input_dir: str) -> DataFrame:
    """The yellow Bronze table after ingesting the yellow feed."""
    return _bronze_query(spark, input_dir, "yellow")


def bronze_green(spark: SparkSession, input_dir: str) -> DataFrame:
    return _bronze_query(spark, input_dir, "green")


def bronze_fhvhv(spark: SparkSession, input_dir: str) -> DataFrame:
    return _bronze_query(spark, input_dir, "fhvhv")


def bronze_fhv(spark: SparkSession, input_dir: str) -> DataFrame:
    return _bronze_query(spark, input_dir, "fhv")


def bronze_append_rerun(spark: SparkSession, input_dir: str) -> DataFrame:
    """The yellow ingest in append mode run twice into a new table: every row stored twice."""
    lake = Lake.for_run(spark)
    raw = raw_feed(spark, input_dir, "yellow")
    for _ in range(2):
        ingest(spark, raw, lake.bronze("yellow"), mode="append")
    return read_bronze(spark, lake.bronze("yellow"), "yellow")


def append_schema_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Appending fhv rows into the yellow Bronze table is refused before any write.

    Returns the yellow table read back after the refused append; it is unchanged.
    """
    lake = Lake.for_run(spark)
    path = lake.bronze("yellow")
    ingest(spark, raw_feed(spark, input_dir, "yellow"), path)
    try:
        ingest(spark, raw_feed(spark, input_dir, "fhv"), path, mode="append")
    except SchemaMismatchError:
        pass
    else:
        raise AssertionError("an append with different columns was accepted")
    return read_bronze(spark, path, "yellow")


BRONZE_SQL = {
    service: f"""
SELECT *,
       NULLIF(regexp_extract(source_file, '_(\\d{{4}})-(\\d{{2}})\\.parquet$', 1), '') AS year,
       NULLIF(regexp_extract(source_file, '_(\\d{{4}})-(\\d{{2}})\\.parquet$', 2), '') AS month
FROM {service}_trips
"""
    for service in SERVICES
}
BRONZE_APPEND_RERUN_SQL = f"SELECT b.* FROM ({BRONZE_SQL['yellow']}) b, (VALUES (1), (2)) t(copy)"
