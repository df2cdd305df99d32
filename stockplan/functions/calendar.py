"""Calendar parts with Monday as day 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday(date: Column | str) -> Column:
    """Day of the week, 0 for Monday to 6 for Sunday."""
    return F.weekday(date)


def weekend_flag(date: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(date) >= 5).cast("int")


def day_name(date: Column | str) -> Column:
    """English weekday name with a capital first letter (Monday ... Sunday)."""
    return F.date_format(date, "EEEE")
