"""The full refresh: raw files to registered Gold in one run, stage by stage.

Stages run in order and the first failure stops the rest. Every stage replaces what it writes
(Bronze month by month, Silver and Gold as whole tables), so running again after a stop at any
point ends with every table as after one clean run.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import schemas
from tripflow.feeds import CONFORMED_FEEDS, PICKUP_COLUMN, RAW_SCHEMAS, SERVICES, SILVER_SERVICES
from tripflow.functions import in_months, month_of_date
from tripflow.operators.bronze import tag_file_period
from tripflow.operators.cleaning import clean_trips, reject_reason
from tripflow.operators.conform import conform
from tripflow.operators.gold import GOLD_BUILDERS, GOLD_FROM_SUMS, hourly_sums
from tripflow.plans import sql
from tripflow.plans.bronze import current_layout, ingest, layout_for, read_bronze
from tripflow.plans.catalog import GOLD_DATABASE, read_registered, register_gold, run_database, sync_registered
from tripflow.plans.gold import DAILY_REVENUE_BY_ZONE_SQL, publish_gold, read_gold, store_gold
from tripflow.plans.inputs import raw_feed
from tripflow.plans.silver import publish_silver, read_silver, rebuild_months, silver_from_feeds, union_of_feeds
from tripflow.session import Lake
from tripflow.sources import layouts, tables
from tripflow.sources.packing import drop_rows

MONTHS_SCHEMA = T.StructType([T.StructField("month", T.StringType())])
#: Counts and sums that both Gold tables follow from, so that Silver is read once.
SUMS = "hourly_sums"
STAGES = (tuple(f"bronze:{s}" for s in SERVICES) + ("silver", f"gold:{SUMS}")
          + tuple(f"gold:{name}" for name in GOLD_FROM_SUMS) + ("register",))


class LostRowsError(RuntimeError):
    """A stored table does not hold the rows that its stage received."""


class StageRows(NamedTuple):
    """Rows that a stage received, dropped by its rules and stored, and the trips these stand for."""

    layer: str
    table_name: str
    rows_in: int
    rows_dropped: int
    rows_stored: int
    trips_stored: int

    def checked(self) -> StageRows:
        if self.trips_stored != self.rows_in - self.rows_dropped:
            raise LostRowsError(f"{self.layer} table {self.table_name} holds {self.trips_stored} trips of "
                                f"{self.rows_in} received and {self.rows_dropped} dropped")
        return self


STAGE_ROWS_SCHEMA = ("layer string, table_name string, rows_in bigint, rows_dropped bigint, rows_stored bigint, "
                     "trips_stored bigint")


def _load_bronze(spark: SparkSession, raw: DataFrame, lake: Lake, service: str, allow_change: bool) -> StageRows:
    ingest(spark, raw, lake.bronze(service), fmt=lake.fmt, allow_change=allow_change)
    # Months and files of earlier loads stay in the table and are none of this load's rows.
    file = F.expr("if(year IS NULL, source_file, NULL)").alias("file")
    loaded = tag_file_period(raw).select("year", "month", file).distinct()
    stored = read_bronze(spark, lake.bronze(service), service, lake.fmt).select("year", "month", file)
    same = [stored[c].eqNullSafe(loaded[c]) for c in ("year", "month", "file")]
    rows = stored.join(loaded, same, "left_semi").count()
    return StageRows("bronze", service, raw.count(), 0, rows, rows)


def _bronze_feeds(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {s: read_bronze(spark, lake.bronze(s), s, lake.fmt) for s in SILVER_SERVICES}


def _build_silver(spark: SparkSession, lake: Lake) -> StageRows:
    bronze = _bronze_feeds(spark, lake)
    trips = union_of_feeds(bronze)
    is_dropped = F.count_if(reject_reason().isNotNull()).alias("dropped")
    seen = Observation()
    publish_silver(spark, clean_trips(trips.observe(seen, is_dropped)), lake.silver(),
                   [lake.bronze(s) for s in SILVER_SERVICES], lake.fmt)
    received = sum(df.count() for df in bronze.values())
    stored = read_silver(spark, lake.silver(), lake.fmt).count()
    dropped = seen.get["dropped"]
    if stored != received - dropped:
        # Work repeated after a lost executor is observed twice, so count again before calling it a loss.
        dropped = trips.agg(is_dropped).first()[0]
    return StageRows("silver", "trips", received, dropped, stored, stored)


def _build_gold(spark: SparkSession, lake: Lake, name: str) -> StageRows | None:
    if name == SUMS:
        sums = hourly_sums(read_silver(spark, lake.silver(), lake.fmt))
        tables.overwrite_table(sums, lake.beside_silver(SUMS), fmt=lake.fmt)
        return None
    sums = spark.read.format(lake.fmt).load(lake.beside_silver(SUMS))
    store_gold(spark, GOLD_FROM_SUMS[name](sums), lake, name)
    sync_registered(spark, name, lake.gold(name))
    rows, trips = read_gold(spark, lake, name).agg(F.count("*"), F.coalesce(F.sum("trips"), F.lit(0))).first()
    return StageRows("gold", name, read_silver(spark, lake.silver(), lake.fmt).count(), 0, rows, trips)


def run_stage(spark: SparkSession, stage: str, lake: Lake, raw: dict[str, DataFrame] | None = None,
              database: str = GOLD_DATABASE, allow_change: bool = False) -> StageRows | None:
    """Run one stage on what the stages before it stored; only Bronze reads ``raw``.

    A missing input table is an error that leaves everything stored as it is. Returns the stage's row
    counts if it stores a table of trips, and raises LostRowsError if they don't add up.
    """
    kind, _, name = stage.partition(":")
    if kind == "register":
        register_gold(spark, lake, database)
        return None
    counts = (_load_bronze(spark, raw[name], lake, name, allow_change) if kind == "bronze"
              else _build_silver(spark, lake) if kind == "silver" else _build_gold(spark, lake, name))
    return counts and counts.checked()


def refresh(spark: SparkSession, raw: dict[str, DataFrame], lake: Lake, database: str = GOLD_DATABASE,
            until: str | None = None, allow_change: bool = False) -> list[StageRows]:
    """Run the stages in order, up to and including ``until`` when given; return their row counts.

    Feeds missing from ``raw`` keep what Bronze has of them. A feed whose layout has changed is taken only
    with ``allow_change``; otherwise the refresh fails before anything is stored. A stage that lost or
    gained rows stops it.
    """
    if until is not None and until not in STAGES:
        raise ValueError(f"unknown stage {until!r}; stages are {STAGES}")
    for service, df in raw.items():
        path = lake.bronze(service)
        if current_layout(spark, path, lake.fmt) is None:
            layouts.layout_with(spark, path, RAW_SCHEMAS[service], df.schema, allow_change)
        layout_for(spark, df, path, lake.fmt, allow_change)
    done = []
    for stage in STAGES if until is None else STAGES[:STAGES.index(until) + 1]:
        if not stage.startswith("bronze:") or stage.partition(":")[2] in raw:
            done.append(run_stage(spark, stage, lake, raw, database, allow_change))
    return [counts for counts in done if counts]


def raw_feeds(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {s: raw_feed(spark, input_dir, s) for s in SERVICES}


def full_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh every layer from the raw tables; return the daily Gold table by its name."""
    lake = Lake.for_run(spark)
    refresh(spark, raw_feeds(spark, input_dir), lake, run_database(lake))
    return read_registered(spark, "daily_revenue_by_zone", run_database(lake))


def refresh_run_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows in, dropped and stored for every table that a full refresh builds."""
    lake = Lake.for_run(spark)
    return spark.createDataFrame(refresh(spark, raw_feeds(spark, input_dir), lake, run_database(lake)), STAGE_ROWS_SCHEMA)


def separate_layer_jobs(spark: SparkSession, input_dir: str, fmt: str = "orc") -> DataFrame:
    """Each layer built by a job of its own, in its own session and in the format ``fmt``."""
    lake = replace(Lake.for_run(spark), fmt=fmt)
    for stage in STAGES:
        session = spark.newSession()
        run_stage(session, stage, lake, raw_feeds(session, input_dir), run_database(lake))
    return read_registered(spark, "daily_revenue_by_zone", run_database(lake))


# ---- loading new arrivals ------------------------------------------------------------------

def touched_months(spark: SparkSession, raw: dict[str, DataFrame], lake: Lake) -> list[str]:
    """Pickup months ('yyyy-MM') of the incoming rows and of the stored Bronze rows they replace.

    The answer has one row per month, so it is collected; the rows themselves never leave the
    executors.
    """
    frames = []
    for service in SILVER_SERVICES:
        if service not in raw:
            continue
        pickup = PICKUP_COLUMN[service]
        incoming = tag_file_period(raw[service])
        frames.append(incoming.select(F.date_format(pickup, "yyyy-MM").alias("m")))
        path = lake.bronze(service)
        if tables.stored_schema(spark, path, schemas.PERIOD_COLUMNS, lake.fmt) is None:
            continue
        # One row per file month and per file without a month: short lists, so the stored
        # rows they replace are found by partition pruning, not by a join over all of Bronze.
        periods = [(r.year, r.month) for r in incoming.select("year", "month").distinct().collect()
                   if r.year is not None]
        loose = [r.source_file for r in incoming.where(F.col("year").isNull())
                 .select("source_file").distinct().collect()]
        stored = read_bronze(spark, path, service, lake.fmt)
        conditions = [(F.col("year") == y) & (F.col("month") == m) for y, m in periods]
        if loose:
            conditions.append(F.col("year").isNull() & F.col("source_file").isin(loose))
        if not conditions:
            continue
        replaced = stored.where(reduce(lambda a, b: a | b, conditions))
        frames.append(replaced.select(F.date_format(pickup, "yyyy-MM").alias("m")))
    if not frames:
        return []
    months = reduce(lambda a, b: a.union(b), frames).where(F.col("m").isNotNull()).distinct()
    return sorted(r.m for r in months.collect())


def refresh_arrivals(spark: SparkSession, raw: dict[str, DataFrame], lake: Lake,
                     database: str | None = GOLD_DATABASE, allow_change: bool = False) -> list[str]:
    """Load newly arrived raw files and rebuild only the pickup months they touch.

    Bronze takes the new files as in a full refresh. Silver rows of the touched months are
    recomputed from all of Bronze, reading only row groups whose pickups can fall in those
    months, and replace those partitions; the Gold partitions of the same months are recomputed
    from them. The months are noted before Bronze changes and struck off at the end, so the next
    load makes up for one that stopped half-way. Returns the months. Changed layouts need
    ``allow_change``.
    """
    for service, df in raw.items():
        layout_for(spark, df, lake.bronze(service), lake.fmt, allow_change)
    noted = lake.beside_silver("months_to_rebuild")
    months = set(touched_months(spark, raw, lake))
    if tables.stored_schema(spark, noted) is not None:
        months |= {r.month for r in tables.read_table(spark, noted, MONTHS_SCHEMA).collect()}
    months = sorted(months)
    note = spark.createDataFrame([(m,) for m in months], MONTHS_SCHEMA)
    tables.overwrite_table(note, noted)
    for service in SERVICES:
        if service in raw:
            ingest(spark, raw[service], lake.bronze(service), fmt=lake.fmt, allow_change=allow_change)
    bronze = _bronze_feeds(spark, lake)
    if tables.stored_schema(spark, lake.silver(), schemas.SILVER_PARTITIONS, lake.fmt) is None:
        publish_silver(spark, silver_from_feeds(bronze), lake.silver(),
                       [lake.bronze(s) for s in SILVER_SERVICES], lake.fmt)
    elif months:
        recent = {s: df.where(in_months(F.col(PICKUP_COLUMN[s]), months)) for s, df in bronze.items()}
        rebuild_months(spark, silver_from_feeds(recent), lake.silver(), months, lake.fmt)
    silver = read_silver(spark, lake.silver(), lake.fmt)
    chosen = month_of_date(F.col("pickup_date")).isin(months)
    for name, build in GOLD_BUILDERS.items():
        path = lake.gold(name)
        if tables.stored_schema(spark, path, schemas.GOLD_PARTITIONS, lake.fmt) is None:
            publish_gold(spark, silver, lake, [name], inputs=[lake.silver()])
        elif months:
            rows = build(silver.where(chosen))
            tables.replace_slice(spark, rows, path, layouts.follow_rows(spark, path, rows, schemas.GOLD_SCHEMAS[name]),
                                 schemas.GOLD_PARTITIONS, chosen, lake.fmt)
            sync_registered(spark, name, path)
    if database is not None:
        register_gold(spark, lake, database)
    tables.overwrite_table(note.limit(0), noted)
    return months


# ---- taking a file back out ----------------------------------------------------------------

WITHDRAWN_SCHEMA = "service string, file string, pickup_date string"


def withdraw_file(spark: SparkSession, lake: Lake, service: str, file: str,
                  database: str | None = GOLD_DATABASE) -> list[str]:
    """Take the rows of one raw file back out of every layer; return the pickup dates it had trips on.

    Bronze files without its rows stay as they are, and so do Silver and Gold partitions of other dates
    and services. The dates are noted first, so after a stop at any point another run ends the same. A
    file that isn't stored changes nothing.
    """
    path, noted = lake.bronze(service), lake.beside_silver("withdrawn")
    bronze, is_file = read_bronze(spark, path, service, lake.fmt), F.col("source_file") == file
    pending = ([] if tables.stored_schema(spark, noted) is None else
               [tuple(r) for r in spark.read.schema(WITHDRAWN_SCHEMA).parquet(noted).collect()])
    others = [n for n in pending if n[:2] != (service, file)]
    dates = {date for s, f, date in pending if (s, f) == (service, file)}
    if service in SILVER_SERVICES:
        gone = clean_trips(conform(bronze.where(is_file), CONFORMED_FEEDS[service]))
        dates |= {r.pickup_date for r in gone.select("pickup_date").distinct().collect()}
    if dates:
        note = [*others, *((service, file, date) for date in sorted(dates))]
        tables.overwrite_table(spark.createDataFrame(note, WITHDRAWN_SCHEMA), noted)
    drop_rows(spark, path, bronze.schema, schemas.PERIOD_COLUMNS, is_file, lake.fmt)
    if tables.stored_schema(spark, f"{path}_resent", fmt=lake.fmt) is not None:
        drop_rows(spark, f"{path}_resent", bronze.schema, ["source_file"], is_file, lake.fmt)
    if not dates:
        return []
    months = sorted({date[:7] for date in dates})
    left = read_bronze(spark, path, service, lake.fmt).where(in_months(F.col(PICKUP_COLUMN[service]), months))
    touched = (F.col("service_type") == service) & F.col("pickup_date").isin(sorted(dates))
    tables.replace_slice(spark, clean_trips(conform(left, CONFORMED_FEEDS[service])), lake.silver(),
                         read_silver(spark, lake.silver(), lake.fmt).schema, schemas.SILVER_PARTITIONS, touched, lake.fmt)
    silver = read_silver(spark, lake.silver(), lake.fmt).where(touched)
    for name, build in GOLD_BUILDERS.items():
        tables.replace_slice(spark, build(silver), lake.gold(name), read_gold(spark, lake, name).schema,
                             schemas.GOLD_PARTITIONS, touched, lake.fmt)
    if database is not None:
        register_gold(spark, lake, database)
    tables.overwrite_table(spark.createDataFrame(others, WITHDRAWN_SCHEMA), noted)
    return sorted(dates)


def withdraw_raw_file(spark: SparkSession, input_dir: str, service: str = "yellow",
                      file: str = "yellow_tripdata_2024-07.parquet") -> DataFrame:
    """The registered daily Gold table after a full refresh from which one file was taken back out."""
    lake = Lake.for_run(spark)
    refresh(spark, raw_feeds(spark, input_dir), lake, run_database(lake))
    withdraw_file(spark, lake, service, file, run_database(lake))
    return read_registered(spark, "daily_revenue_by_zone", run_database(lake))


WITHDRAW_RAW_FILE_SQL = DAILY_REVENUE_BY_ZONE_SQL.replace(
    "FROM yellow_trips", "FROM yellow_trips WHERE source_file IS DISTINCT FROM 'yellow_tripdata_2024-07.parquet'")
_DROPPED_SQL = "(SELECT count(*) FROM union_services) - (SELECT count(*) FROM silver_trips)"
REFRESH_RUN_REPORT_SQL = sql.with_gold(" UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{s}' AS table_name, count(*) AS rows_in, 0 AS rows_dropped, count(*) AS rows_stored, "
     f"count(*) AS trips_stored FROM {s}_trips" for s in SERVICES]
    + [f"SELECT 'silver', 'trips', (SELECT count(*) FROM union_services), {_DROPPED_SQL}, count(*), count(*) FROM silver_trips"]
    + [f"SELECT 'gold', '{name}', (SELECT count(*) FROM silver_trips), 0, count(*), CAST(coalesce(sum(trips), 0) AS BIGINT) "
       f"FROM {name}" for name in GOLD_BUILDERS]))
