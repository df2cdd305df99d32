"""Column expressions shared by the operators."""

from stockplan.functions.calendar import day_name, weekday, weekend_flag
from stockplan.functions.metrics import abs_error, mae, round_even, safe_ratio, wmape_pct

__all__ = ["abs_error", "day_name", "mae", "round_even", "safe_ratio", "weekday", "weekend_flag", "wmape_pct"]
