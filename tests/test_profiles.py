"""Approximate profile against the exact one on the test tables."""

from __future__ import annotations

import os

import pytest

from stockplan.plans import profiling


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_profile_is_within_five_percent(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    exact = profiling.panel_profile(spark, root).collect()[0]
    approx = profiling.panel_profile_approx(spark, root).collect()[0]
    assert approx.rows == exact.rows
    assert (approx.date_min, approx.date_max) == (exact.date_min, exact.date_max)
    for name in ("stores", "items", "observed_series"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]
    assert approx.series == approx.stores * approx.items
