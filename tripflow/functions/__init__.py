"""Column expressions shared by the operators; all are compositions of Spark built-ins."""

from tripflow.functions.periods import file_month, file_year, in_months, month_of_date
from tripflow.functions.trips import (
    pickup_date,
    pickup_hour,
    whole_second_minutes,
    zero_if_null,
)

__all__ = [
    "file_year", "file_month", "in_months", "month_of_date", "pickup_date", "pickup_hour",
    "whole_second_minutes", "zero_if_null",
]
