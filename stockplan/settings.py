"""Planning parameters.

Parameter sets live in a small table (one row per ``config_id``); the dataclass below carries the
defaults of the standard planning run and is used where a caller passes no table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PlanConfig:
    """One parameter set of a planning run."""

    config_id: int = 1
    horizon_days: int = 90
    lead_time_days: int = 7
    review_days: int = 7
    service_level: float = 0.95
    z: float = 1.6449
    unit_cost: float = 8.0
    holding_rate: float = 0.25
    order_cost: float = 60.0

    def __post_init__(self) -> None:
        if self.horizon_days < 1:
            raise ValueError("horizon_days must be at least 1")
        if self.lead_time_days < 1:
            raise ValueError("lead_time_days must be at least 1: orders placed with no lead time never arrive")
        if self.review_days < 1:
            raise ValueError("review_days must be at least 1")

    @property
    def protection_days(self) -> int:
        """Days a periodic-review order must cover: review period plus lead time."""
        return self.review_days + self.lead_time_days


CONFIG_COLUMNS = (
    "config_id", "horizon_days", "lead_time_days", "review_days", "service_level", "z",
    "unit_cost", "holding_rate", "order_cost",
)


def config_table(configs: DataFrame) -> DataFrame:
    """Normalise a parameter table to the columns and types the operators use."""
    return configs.select(
        F.col("config_id").cast("bigint"),
        F.col("horizon_days").cast("int"),
        F.col("lead_time_days").cast("int"),
        F.col("review_days").cast("int"),
        F.col("service_level").cast("double"),
        F.col("z").cast("double"),
        F.col("unit_cost").cast("double"),
        F.col("holding_rate").cast("double"),
        F.col("order_cost").cast("double"),
    )


def load_config(configs: DataFrame, config_id: int = 1) -> PlanConfig:
    """Fetch one parameter set as a ``PlanConfig``.

    The parameter table is a handful of rows, so reading one of them on the driver is a bounded
    lookup, not a data transfer.
    """
    rows = config_table(configs).filter(F.col("config_id") == config_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one parameter set with config_id {config_id}, found {len(rows)}")
    return PlanConfig(**rows[0].asDict())
