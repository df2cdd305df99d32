"""The global model: gradient-boosted regression trees over all series' training rows.

Store and item enter as plain numbers next to the lags, rolling means and calendar parts. Every
holdout day is scored directly from its own features, never from other forecasts. Training bins the
features once and adds up histograms for each tree level across the cluster (``operators.trees``).

Boosting goes on in blocks of rounds. Each round learns what the rounds before it leave of the sales, and the
error on rows kept out of the training says when another block isn't worth its time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockplan.operators import trees
from stockplan.operators.features import feature_names
from stockplan.operators.forecast import clip_forecast


@dataclass(frozen=True)
class BoostingParams:
    """Squared-error boosting settings.

    Trees fit twice the residual, the slope of the squared error, so a step size here matches a learning rate of
    twice its size in libraries that fit the plain residual. Histogram boosters that cap a tree at 31 leaves grow trees
    of about 2^5 leaves whatever their depth limit, so depth 5 is the matching tree size where trees grow
    level by level. ``max_iter`` bounds the rounds of all blocks together. Boosting stops at the first block that
    lowers the mean absolute error on the rows kept out by less than the share ``least_gain``, and a block that
    raises it is dropped. (Squared errors there hang on a few days of exceptional sales.)
    """

    max_iter: int = 400
    block: int = 30
    least_gain: float = 0.005
    max_depth: int = 5
    step_size: float = 0.1
    min_instances_per_node: int = 20
    max_bins: int = 255


HELD_OUT_ONE_IN = 10
"""One training row in so many measures the error instead of being learned from."""

BLOCK_ROWS = 50_000
"""Rows that a task handles at a time: enough to outweigh the calls, few enough for the processor's cache."""


@dataclass
class GlobalModel:
    """The inputs' names and cuts, and the fitted blocks of trees; a forecast is the sum of all trees' predictions."""

    names: list[str]
    cuts: list[np.ndarray]
    blocks: list[list[tuple]]

    @property
    def trees(self) -> list[tuple]:
        return [tree for block in self.blocks for tree in block]

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``_prediction``."""
        cloudpickle.register_pickle_by_value(trees)
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        cuts, fitted = self.cuts, self.trees

        def predict(inputs: pd.DataFrame) -> pd.Series:
            return pd.Series(trees.predicted(trees.to_bins(inputs.to_numpy(float).T, cuts), fitted))

        inputs = F.struct(*[F.col(n).cast("double").alias(n) for n in self.names])
        return rows.withColumn("_prediction", F.pandas_udf(predict, "double")(inputs))


def _cuts(rows: DataFrame, names: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """Values that part each input's rows into at most ``max_bins`` bins of about equal size."""
    shares = [i / max_bins for i in range(1, max_bins)]
    found = rows.agg(*[F.percentile_approx(n, shares, 10 * max_bins).alias(n) for n in names]).first()
    return [np.unique(np.array(found[n] or [], float)) for n in names]


def _blocks(rows: DataFrame, names: Sequence[str], cuts: Sequence[np.ndarray]) -> RDD:
    """``rows`` (inputs, _sales, _held_out) as blocks for growing trees, dealt evenly over the cores."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held_out = batch["_held_out"].to_numpy(zero_copy_only=False)
            bins = trees.to_bins([batch[n].to_numpy(zero_copy_only=False) for n in names], cuts)
            sales = batch["_sales"].to_numpy(zero_copy_only=False)
            parts = [(kind, bins[:, held_out == kind].tobytes(), sales[held_out == kind].tobytes()) for kind in (False, True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], ["held_out", "bins", "sales"])

    def unpack(packed: Iterator[Row]) -> Iterator[tuple]:
        waiting: dict[bool, list] = {False: [], True: []}
        for row in packed:
            parts = waiting[row.held_out]
            parts.append((np.frombuffer(row.bins, np.uint8).reshape(len(names), -1), np.frombuffer(row.sales)))
            if sum(len(sales) for _, sales in parts) >= BLOCK_ROWS:
                yield row.held_out, np.asfortranarray(np.hstack([b for b, _ in parts])), np.hstack([s for _, s in parts])
                parts.clear()
        for held_out, parts in waiting.items():
            if parts:
                yield held_out, np.asfortranarray(np.hstack([b for b, _ in parts])), np.hstack([s for _, s in parts])

    packed = rows.mapInArrow(pack, "held_out boolean, bins binary, sales binary")
    return packed.repartition(rows.sparkSession.sparkContext.defaultParallelism).rdd.mapPartitions(unpack)


def _after(fitted: Sequence[tuple], block: tuple) -> tuple:
    """``block`` with what it misses once ``fitted`` trees are added to the forecast."""
    held_out, bins, missed = block
    return held_out, bins, missed - trees.predicted(bins, fitted)


def _held_out_error(blocks: RDD) -> float | None:
    """Mean absolute error on the rows kept out, if there are any."""
    sums = blocks.filter(lambda b: b[0]).map(lambda b: (float(np.abs(b[2]).sum()), len(b[2])))
    missed, n = sums.fold((0.0, 0), lambda a, b: (a[0] + b[0], a[1] + b[1]))
    return missed / n if n else None


def fit_global_model(training: DataFrame, params: BoostingParams = BoostingParams(), features: Sequence[str] | None = None) -> GlobalModel:
    """Fit the boosted trees on ``training`` (target ``sales``)."""
    cloudpickle.register_pickle_by_value(trees)  # Python workers need not have this package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = list(features) if features is not None else feature_names()
    held_out: Column = F.pmod(F.xxhash64(*names, "sales"), F.lit(HELD_OUT_ONE_IN)) == 0
    if training.where(~held_out).isEmpty():
        held_out = F.lit(False)
    inputs = [F.col(n).cast("double").alias(n) for n in names]
    rows = training.select(*inputs, F.col("sales").cast("double").alias("_sales"), held_out.alias("_held_out"))
    model = GlobalModel(names, _cuts(rows, names, params.max_bins), [])
    start = _blocks(rows, names, model.cuts).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    left, best = params.max_iter, None
    while left > 0:
        # Each block sets out from the first rows again, so that no chain of steps gets long.
        before, now = None, start.map(partial(_after, model.trees)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        block: list[tuple] = []
        for _ in range(min(params.block, left)):
            levels, values = trees.grow(now, params.max_depth, params.min_instances_per_node)
            if before:
                before.unpersist()
            # The very first tree brings the forecast to the level of sales, so it counts in full.
            tree = levels, values * (2 * params.step_size if block or model.blocks else 1.0)
            block.append(tree)
            before, now = now, now.map(partial(_after, [tree])).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        error = _held_out_error(now)
        before.unpersist()
        now.unpersist()
        left -= params.block
        if best is None or error is None or error < best:
            model.blocks.append(block)
        if best is not None and error is not None and error > best * (1 - params.least_gain):
            break
        best = error
    start.unpersist()
    return model


def global_forecast(model: GlobalModel, rows: DataFrame) -> DataFrame:
    """``rows`` (feature table rows) with ``forecast``: the model's prediction floored at 0.

    Fill missing inputs first (``features.fill_missing_features``); any that remain reach the trees
    as NaN, so every row still gets a forecast.
    """
    return model.transform(rows).withColumn("forecast", clip_forecast(F.col("_prediction"))).drop("_prediction")
