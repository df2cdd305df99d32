"""Shared context of the jobs: the tables of one data folder, the clean panel, parameters and the
run folder where written tables live."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from pyspark.sql import functions as F

from stockplan.operators.panel import coming_days, regularize_daily
from stockplan.settings import PlanConfig, config_table, load_config
from stockplan.sources.sales import latest_loads, split_known, typed_sales
from stockplan.sources.tables import read_table, table_path
from stockplan.workspace import table_dir


RUN_TAG = "stockplan.run"
"""Session setting naming a planning run; stored results are kept per run."""


class Run:
    """One planning run over the tables in ``root`` with parameter set ``config_id``.

    With ``days_back`` the run knows no sales of the last so many days, as if it had been made that much earlier.
    """

    def __init__(self, spark: SparkSession, root: str, config_id: int = 1, refresh: bool = False, days_back: int = 0):
        self.spark = spark
        self.root = root
        self.config_id = config_id
        self.refresh = refresh
        self.days_back = days_back

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def key(self) -> str:
        """Identifies the run: the optional session tag ``stockplan.run`` and the input folder.

        Stable while the input grows, so streaming jobs find their saved progress again."""
        sig = self.spark.conf.get(RUN_TAG, "") + "|"
        sig += os.path.abspath(self.root) if "://" not in self.root else self.root
        return hashlib.sha1(sig.encode()).hexdigest()[:16]

    @cached_property
    def input_signature(self) -> str:
        """Changes with the files of any table that forecasts read and with the run's parameters, so
        that stored learned results are fitted anew."""
        parts = [repr(self.config), *([f"{self.days_back} days back"] if self.days_back else [])]
        for name in ("sales_daily", "stores", "products"):
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(self.root, name))
            file = F.xxhash64("path", "length", "modificationTime")  # without ``content``, files are listed, not read
            parts.append(str(tuple(files.agg(F.count(file), F.bit_xor(file)).first())))
        return hashlib.sha1("|".join(parts).encode()).hexdigest()[:10]

    def folder(self, *parts: str) -> str:
        return table_dir(self.spark, "runs", self.key, *parts)

    @cached_property
    def _known_and_quarantine(self) -> tuple[DataFrame, DataFrame]:
        known, bad = split_known(typed_sales(self.table("sales_daily")), self.table("stores"), self.table("products"))
        if self.days_back:
            known = known.filter(F.col("date") <= known.agg(F.date_sub(F.max("date"), self.days_back)).scalar())
        return known, bad

    @cached_property
    def sales_rows(self) -> int:
        """Number of raw sales rows, which Parquet files state without being read."""
        return self.table("sales_daily").count()

    @cached_property
    def panel(self) -> DataFrame:
        """The clean panel (latest load per store-item-day, known ids only)."""
        return latest_loads(self._known_and_quarantine[0], self.sales_rows)

    @property
    def daily_with_coming_days(self) -> DataFrame:
        """``daily`` followed by the days of the horizon after ``last_day`` on which each series is still on sale.

        The coming days, without sales, join the raw rows before these are shuffled by series."""
        known = self._known_and_quarantine[0]
        days = coming_days(known, self.table("stores"), self.table("products"), self.last_day, self.horizon)
        return regularize_daily(latest_loads(known.unionByName(days, allowMissingColumns=True), self.sales_rows))

    @property
    def quarantine(self) -> DataFrame:
        return self._known_and_quarantine[1]

    @cached_property
    def config(self) -> PlanConfig:
        return load_config(self.table("plan_configs"), self.config_id)

    @cached_property
    def configs(self) -> DataFrame:
        """Every parameter set."""
        return config_table(self.table("plan_configs"))

    @property
    def horizon(self) -> int:
        return self.config.horizon_days

    @property
    def daily(self) -> DataFrame:
        """The panel on a complete daily calendar per series."""
        return regularize_daily(self.panel)

    @property
    def last_day(self) -> Column:
        """Latest panel date. Deduplication keeps every date, so it is taken from the raw rows with
        known ids, which needs only the date column and no shuffle."""
        return self._known_and_quarantine[0].agg(F.max("date")).scalar()

    @property
    def first_day(self) -> Column:
        """Earliest panel date, found like ``last_day``."""
        return self._known_and_quarantine[0].agg(F.min("date")).scalar()

    @property
    def cutoff(self) -> Column:
        """First holdout day of the run's horizon."""
        return F.date_sub(self.last_day, self.horizon - 1)

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table of this run, written once by ``build`` and read back on later calls.

        Used for learned results that are expensive to recompute (fitted forecasts): every job of the
        run then sees the same predictions. A run made with ``refresh`` rebuilds them.
        """
        path = self.folder("stored", f"{name}_{self.input_signature}")
        if not self.refresh:
            try:
                self.spark.read.text(f"{path}/_SUCCESS").limit(1).count()
                return self.spark.read.parquet(path)
            except AnalysisException:
                pass
        build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
