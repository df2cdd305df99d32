"""Forecast error measures and guarded arithmetic.

Divisions go through ``try_divide`` so an empty or all-zero denominator gives null instead of an
error; rounding is half to even (``bround``), the convention of the published scores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def abs_error(actual: Column | str, forecast: Column | str) -> Column:
    """Row-level absolute error."""
    return F.abs(_col(actual) - _col(forecast))


def mae(actual: Column | str, forecast: Column | str) -> Column:
    """Mean absolute error, pooled over rows (aggregate)."""
    return F.avg(abs_error(actual, forecast))


def wmape_pct(actual: Column | str, forecast: Column | str) -> Column:
    """Weighted mean absolute percentage error: 100 * sum|a - f| / sum|a| (aggregate); null if sum|a| is 0."""
    return F.lit(100.0) * safe_ratio(
        F.sum(abs_error(actual, forecast)).cast("double"), F.sum(F.abs(_col(actual))).cast("double")
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is null or 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def round_even(c: Column | str, scale: int) -> Column:
    """Round half to even to ``scale`` decimals."""
    return F.bround(_col(c), scale)
