"""Trip-level column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column) -> Column:
    """Money as double with a missing value counted as 0.0; the NULL test comes before the cast."""
    return F.when(value.isNull(), F.lit(0.0)).otherwise(value.try_cast("double"))


def whole_second_minutes(start: Column, end: Column) -> Column:
    """Minutes between two timestamps, each cut to the whole second before subtracting.

    From 00.9 s to 01.1 s this is 1/60 minute, where an exact difference would be 0.2 s.
    """
    return (F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(60.0)


def pickup_date(ts: Column) -> Column:
    """Calendar date of a timestamp as 'yyyy-MM-dd' text."""
    return F.date_format(ts, "yyyy-MM-dd")


def pickup_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(ts)
