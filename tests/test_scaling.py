"""Steps whose cost must stay bounded as tables grow, and that their shortcuts change no result."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from stockplan.operators import trees
from stockplan.plans import stocking
from stockplan.sources.sales import ROWS_PER_TASK, spread


def test_a_tree_cuts_where_the_squared_error_falls_most(spark):
    rng = np.random.default_rng(7)
    bins = rng.integers(0, 40, (3, 6000)).astype(np.uint8)
    missed = 5.0 * (bins[1] > 20) + 2.0 * (bins[0] > 10) * (bins[1] > 20) + rng.normal(0, 0.1, 6000)
    parts = [(False, bins[:, i::4], missed[i::4]) for i in range(4)] + [(True, bins, missed + 100)]
    levels, values = trees.grow(spark.sparkContext.parallelize(parts, 5), 2, 20)
    assert (levels[0][0][0], levels[0][1][0]) == (1, 20)
    assert (levels[1][0][1], levels[1][1][1]) == (0, 10)
    leaf = trees.reached(bins, levels)
    for node in range(4):  # every leaf holds the mean of its own rows, though only one of two sisters is added up
        assert np.isclose(values[node], missed[leaf == node].mean())


def test_tasks_hold_a_bounded_number_of_sales_rows(spark):
    rows = spark.range(100).select(F.col("id").alias("store"))
    for size in (50_000_000, 500_000_000):
        tasks = spread(rows, size, "store").rdd.getNumPartitions()
        assert size / tasks <= ROWS_PER_TASK


def test_seasonal_errors_of_a_stored_panel_come_in_bounded_tasks(spark, tmp_path):
    days = spark.range(1000).select(F.date_add(F.lit("2015-01-01").cast("date"), F.col("id").cast("int")).alias("date"), "id")
    days.select("date", F.lit(1).alias("store"), F.lit(2).alias("item"), F.col("id").alias("sales")).write.parquet(f"{tmp_path}/panel")
    cutoff = F.lit("2017-09-20").cast("date")
    run = SimpleNamespace(panel=spark.read.parquet(f"{tmp_path}/panel"), sales_rows=100_000_000, cutoff=cutoff, horizon=7)
    errors = stocking._seasonal_naive_errors(run)
    assert run.sales_rows / errors.rdd.getNumPartitions() <= ROWS_PER_TASK
    assert {(r.sales, r.forecast) for r in errors.collect()} == {(n, n - 364.0) for n in range(993, 1000)}
