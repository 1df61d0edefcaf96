"""Periods named by raw file names and by pickup dates."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monthly raw file name ends in _YYYY-MM.parquet, e.g. yellow_tripdata_2024-07.parquet.
FILE_PERIOD_PATTERN = r"_(\d{4})-(\d{2})\.parquet$"


def _period_part(file_name: Column, group: int) -> Column:
    # regexp_extract yields '' when the name does not match; that becomes NULL.
    return F.nullif(F.regexp_extract(file_name, FILE_PERIOD_PATTERN, group), F.lit(""))


def file_year(file_name: Column) -> Column:
    """Four-digit year of a monthly file name as text, NULL when the name breaks the pattern."""
    return _period_part(file_name, 1)


def file_month(file_name: Column) -> Column:
    """Two-digit month of a monthly file name as text, leading zero kept."""
    return _period_part(file_name, 2)


def month_of_date(date_text: Column) -> Column:
    """'yyyy-MM' of a 'yyyy-MM-dd' date string."""
    return F.substring(date_text, 1, 7)


def in_months(ts: Column, months: Iterable[str]) -> Column:
    """``ts`` falls in one of the months ('yyyy-MM').

    These are plain ranges, so Parquet row groups whose times lie outside every month are skipped.
    The bounds are written as text and don't depend on the host's time zone.
    """
    def within(month: str) -> Column:
        start = F.to_date(F.lit(f"{month}-01"))
        return ((ts >= start.cast("timestamp_ntz"))
                & (ts < F.add_months(start, 1).cast("timestamp_ntz")))

    return reduce(lambda a, b: a | b, map(within, months), F.lit(False))
