"""Loading raw sales, feed lines and run documents, on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from stockplan.plans.loading import load_csv_panel
from stockplan.plans.run import Run
from stockplan.operators.restatements import feed_winners, merge_restatements, restatement_changes
from stockplan.sources.feed import ingest_feed_lines
from stockplan.sources.sales import build_panel

D = dt.date
T = dt.datetime
RAW = "date date, store bigint, item bigint, sales bigint, ingested_at timestamp_ntz"


def _dims(spark):
    stores = spark.createDataFrame([(1,), (2,)], "store bigint")
    products = spark.createDataFrame([(10,), (11,)], "item bigint")
    return stores, products


def test_latest_load_wins_ties_to_greatest_and_unknown_ids_are_quarantined(spark):
    stores, products = _dims(spark)
    rows = [
        (D(2017, 1, 1), 1, 10, 5, T(2017, 1, 2)),
        (D(2017, 1, 1), 1, 10, 7, T(2017, 1, 5)),
        (D(2017, 1, 1), 1, 10, 7, T(2017, 1, 5)),
        (D(2017, 1, 2), 1, 10, None, T(2017, 1, 3)),
        (D(2017, 1, 2), 1, 10, 3, T(2017, 1, 3)),
        (D(2017, 1, 3), 1, 10, None, T(2017, 1, 4)),
        (D(2017, 1, 3), 3, 10, 9, T(2017, 1, 4)),
        (D(2017, 1, 3), 1, 99, 9, T(2017, 1, 4)),
    ]
    panel, bad = build_panel(spark.createDataFrame(rows, RAW), stores, products)
    got = {(r.date, r.store, r.item): (r.sales, r.loads) for r in panel.collect()}
    assert got == {
        (D(2017, 1, 1), 1, 10): (7, 3),
        (D(2017, 1, 2), 1, 10): (3, 2),
        (D(2017, 1, 3), 1, 10): (None, 1),
    }
    assert sorted(r.reason for r in bad.collect()) == ["unknown item", "unknown store"]


def test_panel_ignores_row_order_and_repeats_change_only_loads(spark):
    stores, products = _dims(spark)
    rows = [(D(2017, 1, d % 5 + 1), 1 + d % 2, 10 + d % 2, d, T(2017, 2, 1 + d % 3)) for d in range(40)]
    a, _ = build_panel(spark.createDataFrame(rows, RAW), stores, products)
    b, _ = build_panel(spark.createDataFrame(list(reversed(rows)), RAW).repartition(5), stores, products)
    assert sorted(a.collect()) == sorted(b.collect())
    c, _ = build_panel(spark.createDataFrame(rows + [rows[0]], RAW), stores, products)
    diff = {(r.date, r.store, r.item): r.loads for r in c.exceptAll(a).collect()}
    key = (rows[0][0], rows[0][1], rows[0][2])
    assert list(diff) == [key]
    assert sorted(r.sales for r in c.drop("loads").collect()) == sorted(r.sales for r in a.drop("loads").collect())


FEED = "file_name string, line_no int, line string"


def test_feed_lines_bind_by_header_and_quarantine_bad_lines(spark):
    # Made-up feed files: one with a byte-order mark, one with its columns in another order.
    lines = [
        ("a.csv", 1, "\ufeffDate, Store ,item,SALES"),
        ("a.csv", 2, "2017-12-18,1,10,30"),
        ("a.csv", 3, "2017-12-18,1,11,n/a"),
        ("a.csv", 4, "   "),
        ("a.csv", 5, "2017/12/19,1,10, 12 "),
        ("a.csv", 6, "2017-12-20,1"),
        ("a.csv", 7, "2017-12-18,1,10,31"),
        ("a.csv", 8, "2017-02-30,1,10,5"),
        ("b.csv", 1, "store,item,date,sales"),
        ("b.csv", 2, "2,11,2017-12-18,4"),
        ("b.csv", 3, "2,11,2017-12-19,"),
    ]
    rows, bad = ingest_feed_lines(spark.createDataFrame(lines, FEED))
    got = {(r.file_name, r.store, r.item, r.date): (r.sales, r.line_no) for r in rows.collect()}
    assert got == {
        ("a.csv", 1, 10, D(2017, 12, 18)): (31, 7),
        ("a.csv", 1, 10, D(2017, 12, 19)): (12, 5),
        ("b.csv", 2, 11, D(2017, 12, 18)): (4, 2),
    }
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == [("a.csv", 3), ("a.csv", 6), ("a.csv", 8), ("b.csv", 3)]


def test_feed_merge_is_idempotent_and_last_file_wins(spark):
    stores, products = _dims(spark)
    panel = spark.createDataFrame(
        [(D(2017, 12, 18), 1, 10, 30), (D(2017, 12, 19), 1, 10, None), (D(2017, 12, 20), 1, 10, 8)],
        "date date, store bigint, item bigint, sales bigint",
    )
    feed = spark.createDataFrame(
        [("a.csv", 1, 10, D(2017, 12, 18), 31, 2), ("b.csv", 1, 10, D(2017, 12, 18), 32, 2),
         ("a.csv", 1, 10, D(2017, 12, 19), 5, 3), ("a.csv", 2, 11, D(2017, 12, 21), 4, 4),
         ("a.csv", 3, 10, D(2017, 12, 21), 4, 5), ("a.csv", 1, 10, D(2017, 12, 20), 8, 6)],
        "file_name string, store bigint, item bigint, date date, sales bigint, line_no int",
    )
    winners = feed_winners(feed, stores, products)
    once = merge_restatements(panel, winners)
    twice = merge_restatements(once, winners)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {(r.store, r.item, r.date): (r.sales, r.source) for r in once.collect()}
    assert got[(1, 10, D(2017, 12, 18))] == (32, "feed")
    assert got[(2, 11, D(2017, 12, 21))] == (4, "feed")
    assert (3, 10, D(2017, 12, 21)) not in got
    changes = {(r.date, r.old_sales, r.new_sales, r.file_name) for r in restatement_changes(panel, winners).collect()}
    assert changes == {
        (D(2017, 12, 18), 30, 32, "b.csv"), (D(2017, 12, 19), None, 5, "a.csv"), (D(2017, 12, 21), None, 4, "a.csv"),
    }


def test_csv_sales_bind_columns_by_header(spark, tmp_path):
    from stockplan.sources.sales import read_sales_csv

    (tmp_path / "a.csv").write_text("item,sales,date,store\n10,5,2017-01-01,1\n11,7,2017-01-02,2\n")
    rows = sorted(read_sales_csv(spark, str(tmp_path / "a.csv")).collect())
    assert [tuple(r) for r in rows] == [(D(2017, 1, 1), 1, 10, 5), (D(2017, 1, 2), 2, 11, 7)]


def test_a_folder_of_csv_files_is_bound_file_by_file_and_loaded_in_order(spark, tmp_path):
    folder = tmp_path / "year=all, sorted"
    folder.mkdir()
    (folder / "a.csv").write_text("store,item,date,sales\n2,1,2017-01-02,\n1,10,2017-01-02,-3\n")
    (folder / "b.csv").write_text("date,store,item,sales\n2017-01-01,1,10,5\n")
    (folder / "c.csv").write_text("store,item,date,sales\n1,2,2017-01-03,7\n")
    rows = load_csv_panel(spark, str(folder)).select("date", "store", "item", "sales").collect()
    assert [tuple(r) for r in rows] == [
        (D(2017, 1, 3), 1, 2, 7), (D(2017, 1, 1), 1, 10, 5), (D(2017, 1, 2), 1, 10, -3), (D(2017, 1, 2), 2, 1, None),
    ]


def test_feed_lines_may_end_in_carriage_returns(spark):
    lines = [("f", 1, "date,store,item,sales\r"), ("f", 2, "2017-12-18,1,2,\t5\r"), ("f", 3, "\r")]
    rows, bad = ingest_feed_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    assert [r["sales"] for r in rows.collect()] == [5] and bad.count() == 0


def test_stored_results_follow_tables_and_parameters(spark, tmp_path):
    def signature() -> str:
        return Run(spark, str(tmp_path)).input_signature

    def write(name: str, n: int) -> None:
        spark.range(n).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    def configure(horizon: int) -> None:
        row = [(1, horizon, 7, 7, 0.95, 1.6449, 8.0, 0.25, 60.0)]
        names = ["config_id", "horizon_days", "lead_time_days", "review_days", "service_level", "z", "unit_cost", "holding_rate", "order_cost"]
        spark.createDataFrame(row, names).write.mode("overwrite").parquet(f"{tmp_path}/plan_configs.parquet")

    for name in ("sales_daily", "stores", "products"):
        write(name, 5)
    configure(90)
    seen = [signature()]
    assert signature() == seen[0]
    for change in (lambda: write("sales_daily", 6), lambda: write("products", 7), lambda: configure(28)):
        change()
        seen.append(signature())
    assert len(set(seen)) == 4
