"""The panel table follows the loads and feed files at hand."""

from __future__ import annotations

import datetime as dt
import os

from stockplan.plans import feeds
from stockplan.plans.run import Run

AT = dt.datetime(2018, 1, 1)
SALES = "date date, store bigint, item bigint, sales bigint, ingested_at timestamp_ntz"


def day(month, n):
    return dt.date(2017, month, n)


def test_merges_write_changed_months_and_forget_withdrawn_files(spark, tmp_path):
    root = str(tmp_path)

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    def feed(*files):  # made-up feed files of one line
        lines = [(name, i + 1, line) for name, text in files for i, line in enumerate(["date,store,item,sales", text])]
        write("sales_feed_lines", lines, "file_name string, line_no int, line string")

    def merged():
        return {(r.date, r.item): (r.sales, r.source) for r in feeds.upsert_feed_restatements(spark, root).collect()}

    def versions():
        return len(os.listdir(Run(spark, root).folder("panel_table", "data")))

    loads = [(day(m, 5), 1, i, 10 * m + i, AT) for m in (10, 11, 12) for i in (1, 2)]
    write("sales_daily", loads, SALES)
    write("stores", [(1,)], "store bigint")
    write("products", [(1,), (2,)], "item bigint")
    feed(("a.csv", "2017-12-05,1,1,7"), ("b.csv", "2017-11-05,1,2,8"))
    loaded = {(d, i): (s, "load") for d, _, i, s, _ in loads}
    both = loaded | {(day(12, 5), 1): (7, "feed"), (day(11, 5), 2): (8, "feed")}
    assert merged() == both
    before = versions()
    assert merged() == both and versions() == before
    feed(("a.csv", "2017-12-05,1,1,7"))
    assert merged() == loaded | {(day(12, 5), 1): (7, "feed")}
    data = Run(spark, root).folder("panel_table", "data")
    newest = max(os.listdir(data), key=lambda name: name)
    assert [name for name in os.listdir(f"{data}/{newest}") if name.startswith("month=")] == ["month=2017-11-01"]
    write("sales_daily", [r for r in loads if r[0].month != 10], SALES)
    assert set(merged()) == {key for key in loaded if key[0].month != 10}
