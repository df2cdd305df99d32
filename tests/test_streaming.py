"""Streaming jobs fed in several micro-batches, stopped and restarted, against the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stockplan.plans import feeds, loading
from stockplan.sources.feed import ingest_feed_lines
from stockplan.streaming.common import publish, read_published
from stockplan.streaming import daily_totals, feed_ingest, panel_upsert


@pytest.fixture(scope="module")
def staged(spark, data_root):
    """A copy of the odd tables whose sales loads and feed lines arrive as several files."""
    src = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="stockplan-stream-")
    for name in ("stores", "products", "plan_configs"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    sales = spark.read.parquet(f"{src}/sales_daily.parquet")
    lines = spark.read.parquet(f"{src}/sales_feed_lines.parquet")
    return root, sales, lines


def _append(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_panel_upsert_across_batches_and_a_restart(spark, staged):
    root, sales, _ = staged
    path = f"{root}/sales_daily.parquet"
    part = F.pmod(F.xxhash64("store", "item", "date", "ingested_at", "sales"), F.lit(4))
    for i in (0, 1):
        _append(sales.filter(part == i), path)
    panel_upsert.streaming_panel_upsert(spark, root, max_files=1)
    for i in (2, 3):
        _append(sales.filter(part == i), path)
    seen = []
    panel_upsert.panel_stream_job(spark, root, "panel_upsert", after_batch=lambda df, b: seen.append(b), max_files=1)
    assert seen == [2, 3], "the restarted job resumes after the two batches it had already applied"
    streamed = panel_upsert.streaming_panel_upsert(spark, root, max_files=1)
    batch = loading.load_sales_panel(spark, root)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    totals = daily_totals.streaming_daily_totals(spark, root, max_files=2)
    want = batch.groupBy("date").agg(F.sum("sales").alias("units"), F.count("sales").alias("series"))
    assert totals.exceptAll(want).count() == 0 and want.exceptAll(totals).count() == 0


def test_replaying_a_batch_changes_nothing(spark, staged):
    root, sales, _ = staged
    base = tempfile.mkdtemp(prefix="stockplan-replay-")
    stores, products = spark.read.parquet(f"{root}/stores.parquet"), spark.read.parquet(f"{root}/products.parquet")
    batch = sales.limit(500)
    args = (stores, products, f"{base}/panel", f"{base}/q", f"{base}/staging")
    panel_upsert.upsert_batch(spark, batch, 0, *args)
    first = read_published(spark, f"{base}/panel", "month").collect()
    panel_upsert.upsert_batch(spark, batch, 0, *args)
    assert sorted(read_published(spark, f"{base}/panel", "month").collect()) == sorted(first)


def test_feed_stream_equals_the_batch_merge(spark, staged):
    root, _, lines = staged
    path = f"{root}/sales_feed_lines.parquet"
    _append(lines.filter(F.col("line_no") <= 20), path)
    _append(lines.filter(F.col("line_no") > 20), path)
    if not os.path.exists(f"{root}/sales_daily.parquet"):
        pytest.skip("needs the staged sales loads")
    streamed = feed_ingest.streaming_feed_ingest(spark, root, max_files=1)
    batch = feeds.upsert_feed_restatements(spark, root)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    _, bad = ingest_feed_lines(spark.read.parquet(path))
    got = feed_ingest.feed_quarantine(spark, root)
    assert got.exceptAll(bad).count() == 0 and bad.exceptAll(got).count() == 0


def test_lines_may_come_before_their_header_and_twice(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([(1,)], "store bigint").write.parquet(f"{root}/stores.parquet")
    spark.createDataFrame([(1,), (2,)], "item bigint").write.parquet(f"{root}/products.parquet")
    loads = [(dt.date(2017, m, 5), 1, 1, m, dt.datetime(2018, 1, 1)) for m in (10, 11, 12)]
    spark.createDataFrame(loads, "date date, store bigint, item bigint, sales bigint, ingested_at timestamp_ntz").write.parquet(f"{root}/sales_daily.parquet")
    path, schema = f"{root}/sales_feed_lines.parquet", "file_name string, line_no int, line string"
    # Made-up feed files. Without its header, the first line that arrives of b.csv is taken for one.
    batches = [
        [("a.csv", 1, "store,item,date,sales"), ("a.csv", 2, "1,1,2017-11-05,50"), ("b.csv", 3, "x"), ("b.csv", 4, "2017-12-05,1,1,60")],
        [("a.csv", 2, "1,1,2017-11-05,50"), ("b.csv", 2, "2017-09-01,1,2,70"), ("b.csv", 1, "date,store,item,sales")],
        [("a.csv", 3, "1,2,2017-11-05"), ("b.csv", 5, "2017-12-05,1,1,61")],
    ]
    for lines in batches:
        _append(spark.createDataFrame(lines, schema), path)
        streamed = feed_ingest.streaming_feed_ingest(spark, root)
        # The batch jobs read each line once.
        once = spark.read.parquet(path).distinct()
        rows, bad = ingest_feed_lines(once)
        assert sorted(feed_ingest.feed_quarantine(spark, root).collect()) == sorted(bad.collect())
        winners = {(r.date, r.item): r.sales for r in rows.orderBy("file_name").collect()}
        want = {(d, i): (s, "load") for d, _, i, s, _ in loads} | {k: (s, "feed") for k, s in winners.items()}
        assert {(r.date, r.item): (r.sales, r.source) for r in streamed.collect()} == want
    assert len(want) == 4 and want[dt.date(2017, 12, 5), 1] == (61, "feed")


def test_a_write_stopped_before_publishing_changes_nothing(spark, tmp_path):
    path, rows = str(tmp_path / "table"), [(1, "a"), (1, "b"), (2, "c")]
    assert read_published(spark, path, "part") is None
    publish(spark.createDataFrame(rows, "part int, x string"), path, "part")
    # The rows of a write that was stopped before it named its partitions.
    spark.createDataFrame([(1, "lost")], "part int, x string").write.partitionBy("part").parquet(f"{path}/data/version=v000000001-stopped")
    assert sorted(read_published(spark, path, "part").select("part", "x").collect()) == rows
    publish(spark.createDataFrame([(1, "d")], "part int, x string"), path, "part")
    assert sorted(read_published(spark, path, "part").select("part", "x").collect()) == [(1, "d"), (2, "c")]
