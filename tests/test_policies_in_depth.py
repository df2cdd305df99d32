"""Service levels, long replays, many cutoffs, the wide demand matrix, and the smoothing equations in SQL."""

from __future__ import annotations

import datetime as dt
import random
from statistics import NormalDist, mean, stdev

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from stockplan.operators import boosting, policy, profile

FIRST = dt.date(2013, 1, 1)


def test_z_of_service_levels(spark):
    levels = [0.5, 0.8, 0.9, 0.95, 0.975, 0.99, 0.995, 0.9999, 0.02, 0.3, 0.97575, 1e-9]
    rows = spark.createDataFrame([(p,) for p in [*levels, 0.0, 1.0, None]], "p double").select(policy.service_z(F.col("p"))).collect()
    assert [r[0] for r in rows[: len(levels)]] == pytest.approx([NormalDist().inv_cdf(p) for p in levels], abs=1e-7)
    assert [r[0] for r in rows[len(levels) :]] == [None] * 3


def plain_replay(demand, level, review, lead_time):
    on_hand, pipe, out = level, [0.0] * lead_time, []
    for t, d in enumerate(demand):
        received = pipe.pop(0)
        shipped = min(on_hand + received, d)
        on_hand += received - shipped
        pipe.append(max(level - on_hand - sum(pipe), 0.0) if t % review == 0 else 0.0)
        out.append((d, received, shipped, d - shipped, on_hand, pipe[-1]))
    return out


def test_history_before_every_cutoff(spark):
    rng = random.Random(2)
    sales = {(s, i, n): rng.choice([None, 0, 3, 50]) for s, i, gap in ((1, 1, 1), (1, 2, 9), (2, 1, 30)) for n in range(gap, 60, gap)}
    panel = spark.createDataFrame([(s, i, FIRST + dt.timedelta(n), v) for (s, i, n), v in sales.items()], "store long, item long, date date, sales long")
    cutoffs = [2, 3, 20, 45, 59]
    given = spark.createDataFrame([(FIRST + dt.timedelta(c),) for c in cutoffs], "cutoff date")
    moments = policy.history_moments(panel, given, F.lit(FIRST))
    got = {(r.store, r.item, (r.cutoff - FIRST).days): (r.n, r.s, r.ss) for r in moments.collect() if r.n}
    expected = {}
    for c in cutoffs:
        for key in {k[:2] for k in sales}:
            known = [v for (s, i, n), v in sales.items() if (s, i) == key and n < c and v is not None]
            if known:
                expected[*key, c] = (len(known), sum(known), sum(v * v for v in known))
    assert got == expected
    configs = spark.createDataFrame([(1, 15, 7, 7, 0.95, 1.6, 8.0, 0.25, 60.0)], "config_id long, horizon_days int, lead_time_days int, review_days int, service_level double, z double, unit_cost double, holding_rate double, order_cost double")
    grid = policy.policy_grid(panel, configs, F.lit(FIRST), F.lit(FIRST + dt.timedelta(59)))
    known = [v for (s, i, n), v in sales.items() if (s, i) == (1, 1) and n < 45 and v is not None]
    row = grid.where("store = 1 and item = 1").first()
    assert (row.mu, row.sigma_hist) == pytest.approx((mean(known), stdev(known)))
    assert "NestedLoop" not in grid._jdf.queryExecution().executedPlan().toString()


def test_wide_matrix_has_the_items_asked_for(spark):
    means = spark.createDataFrame([(1, 10, 2.5), (1, 11, 0.0), (2, 10, 4.0), (2, 99, 1.0)], "store long, item long, avg_sales double")
    wide = profile.demand_matrix(means, [11, 10, 7])
    assert wide.columns == ["store", "item_11", "item_10", "item_7"]
    assert sorted(map(tuple, wide.collect())) == [(1, 0.0, 2.5, None), (2, None, 4.0, None)]


SMOOTHING_SQL = """
WITH RECURSIVE state AS (
    SELECT -1 AS t, $level::DOUBLE AS l, $trend::DOUBLE AS b, $season::DOUBLE[] AS s, 0::DOUBLE AS sse
    UNION ALL
    SELECT t + 1, l + b + $alpha * e, b + $alpha * $beta * e, list_concat(s[2:], [s[1] + $gamma * e]), sse + e * e
    FROM (SELECT state.*, coalesce(y.y - (l + b + s[1]), 0) AS e FROM state JOIN y ON y.t = state.t + 1)
)
SELECT l, b, s, sse FROM state ORDER BY t DESC LIMIT 1
"""
"""The smoothing equations for fixed weights; the season's next value stands first in ``s``."""


def test_boosting_stops_when_blocks_gain_nothing(spark):
    rows = spark.range(3000).select((F.col("id") % 10).alias("x"), ((F.col("id") % 10) * 7 + F.xxhash64("id") % 1000 / 400).alias("sales"), "id")
    params = boosting.BoostingParams(max_iter=60, block=6, max_depth=3)
    model = boosting.fit_global_model(rows, params, ["x"])
    assert 1 <= len(model.blocks) < 10
    scored = boosting.global_forecast(model, rows)
    assert scored.columns == [*rows.columns, "forecast"]
    assert scored.agg(F.avg(F.abs(F.col("sales") - F.col("forecast")))).first()[0] < 3
