"""Data-quality measurements of the raw feeds and of the layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.feeds import FHVHV, PICKUP_COLUMN
from tripflow.functions import file_month, file_year, pickup_date
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.conform import conform
from tripflow.session import checkpoint_dir


class LayerMismatchError(AssertionError):
    """Silver and the Gold tables disagree on trips or revenue."""


def fhvhv_zero_total_audit(fhvhv: DataFrame) -> DataFrame:
    """Per pickup date, Silver app rides whose total became 0.0 because a fee part was missing,
    and the fares those rides carried."""
    missing_part = F.greatest(*[F.col(c).isNull() for c in FHVHV.total_parts])
    tagged = conform(fhvhv.withColumn("_zeroed", missing_part), FHVHV, keep=("_zeroed",))
    zeroed = clean_trips(tagged, keep=("_zeroed",)).where(F.col("_zeroed"))
    return (zeroed.groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("zeroed_trips"),
                 F.sum("fare_amount").alias("fare_in_zeroed")))


def late_trip_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per raw monthly file, rows whose pickup lies before or after the file's month.

    Files whose name gives no month have no row. Pickups are compared as wall-clock values.
    """
    frames = []
    for service, df in feeds.items():
        pickup = F.col(PICKUP_COLUMN[service])
        year, month = file_year(F.col("source_file")), file_month(F.col("source_file"))
        start = F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
        frames.append(df.where(year.isNotNull()).select(
            F.lit(service).alias("service"), "source_file",
            (pickup < start.cast("timestamp_ntz")).alias("_before"),
            (pickup >= F.add_months(start, 1).cast("timestamp_ntz")).alias("_after"),
            pickup.isNull().alias("_missing")))
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    return (stacked.groupBy("service", "source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_before"), 1)).alias("before_month"),
                 F.count(F.when(F.col("_after"), 1)).alias("after_month"),
                 F.count(F.when(F.col("_missing"), 1)).alias("missing_pickup")))


def duplicate_trip_report(silver: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeats of Silver per service and pickup date.

    The pickup date, hour and minutes follow from the other columns, so they don't tell rows apart.
    Rows are first counted per distinct value (NULL equal to NULL), each partition reducing its
    own repeats, then the counts are summed per service and date.
    """
    per_row = (silver.groupBy(*schemas.COMMON_TRIPS.fieldNames()).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("pickup_date", pickup_date(F.col("pickup_datetime"))))
    return (per_row.groupBy("service_type", "pickup_date")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def layer_totals(silver: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and service as each layer states them, also where only
    one layer has any."""
    keys = ["pickup_date", "service_type"]
    s = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("silver_trips"),
                                  F.sum("total_amount").alias("silver_revenue"))
    d = daily.groupBy(*keys).agg(F.sum("trips").cast("bigint").alias("daily_trips"),
                                 F.sum("revenue").alias("daily_revenue"))
    h = hourly.groupBy(*keys).agg(F.sum("trips").cast("bigint").alias("hourly_trips"))
    return s.join(d, on=keys, how="full").join(h, on=keys, how="full")


def disagreements(totals: DataFrame, rel_tol: float = 1e-9, abs_tol: float = 1e-6) -> DataFrame:
    """Rows of ``layer_totals`` where the layers disagree."""
    same_trips = ((F.col("silver_trips") == F.col("daily_trips"))
                  & (F.col("silver_trips") == F.col("hourly_trips")))
    gap = F.abs(F.col("silver_revenue") - F.col("daily_revenue"))
    same_revenue = gap <= F.greatest(F.lit(abs_tol), F.abs(F.col("silver_revenue")) * rel_tol)
    return totals.where(~F.coalesce(same_trips & same_revenue, F.lit(False)))


def reconcile(silver: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Layer totals per date and service; raises LayerMismatchError when any row disagrees."""
    checkpoint_dir(silver.sparkSession)
    totals = layer_totals(silver, daily, hourly).checkpoint()
    bad = disagreements(totals)
    if not bad.isEmpty():
        sample = [r.asDict() for r in bad.limit(5).collect()]
        raise LayerMismatchError(f"layers disagree, for example: {sample}")
    return totals




def profile_columns(df: DataFrame, by: str = "source_file") -> DataFrame:
    """Gaps, odd values and ranges of every column but ``by``, for each value of ``by``.

    Returns ``by``, ``column_name``, ``data_type``, ``rows``, ``nulls``, ``nans``, ``blanks`` (texts of
    spaces or nothing), ``distinct_values`` and the least and greatest number or time. Values are
    counted where they are read, so a value shared by most rows costs no more than any other.
    """
    kinds = {"number": ("double", "float"), "whole": ("bigint", "int", "smallint", "tinyint"),
             "time": ("timestamp_ntz",), "text": ("string",)}
    types = {"number": "double", "whole": "bigint", "time": "timestamp_ntz", "text": "string"}

    def cell(name: str, stored: str) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.lit(stored).alias("data_type"), *[
            (F.col(name) if stored in kinds[k] else F.lit(None)).cast(types[k]).alias(k) for k in kinds])

    cells = df.select(by, F.explode(F.array(*[cell(c, t) for c, t in df.dtypes if c != by])).alias("cell"))
    values = cells.select(by, "cell.*").groupBy(by, "column_name", "data_type", *kinds).agg(F.count("*").alias("n"))
    is_null = F.coalesce(*[F.col(k).cast("string") for k in kinds]).isNull()
    is_nan = F.coalesce(F.isnan("number"), F.lit(False))
    number = F.when(~is_nan, F.coalesce("number", F.col("whole").cast("double")))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return values.groupBy(by, "column_name", "data_type").agg(
        F.sum("n").alias("rows"), rows_where(is_null).alias("nulls"), rows_where(is_nan).alias("nans"),
        rows_where(F.btrim("text") == "").alias("blanks"), F.count_if(~is_null).alias("distinct_values"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"),
        F.min("time").alias("min_time"), F.max("time").alias("max_time"))
