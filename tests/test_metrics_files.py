"""Metrics files: reading a folder of them, setting broken ones aside and writing them back."""

from __future__ import annotations

import json

import pytest

from stockplan.plans.history import load_metrics_files

# Made-up run documents in the shape that a planning run writes.
DOCUMENT = {
    "data": {"rows": 10, "stores": 1, "items": 2, "date_min": "2013-01-01", "date_max": "2017-12-31", "series": 2},
    "config": {"horizon_days": 90, "unit_cost": None},
    "forecast": {"models": {"Naive": {"MAE": 12.5, "WMAPE_pct": 25}, "ETS": {"MAE": None}}, "horizon_days": 90, "best_model": None},
    "inventory": {"avg_eoq_units": 217.0, "note": "Zürich\n – „ok“"},
}


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_files_are_scored_and_written_back_field_for_field(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "many lines é.json").write_text(json.dumps(DOCUMENT, indent=2, ensure_ascii=False) + "\n\n", encoding="utf-8")
    (folder / "one.json").write_text(json.dumps(DOCUMENT))
    broken = {"cut.json": json.dumps(DOCUMENT)[:-9], "empty.json": "", "list.json": "[1]", "two.json": "{} {}"}
    for name, text in broken.items():
        (folder / name).write_text(text)
    found = rows(load_metrics_files(spark, str(folder), str(tmp_path / "out")))
    assert found == [
        (name, model, *scores, 90) for name in ("many lines é.json", "one.json") for model, scores in (("ETS", (None, None)), ("Naive", (12.5, 25.0)))
    ]
    bad = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert {r.path.rsplit("/", 1)[1] for r in bad} == set(broken) and all(r.reason for r in bad)
    written = list((tmp_path / "out/documents").glob("*.json"))
    assert len(written) == 2 and all(json.loads(f.read_text(encoding="utf-8")) == DOCUMENT for f in written)
    assert rows(load_metrics_files(spark, str(tmp_path / "out/documents"), str(tmp_path / "again"))) == found
    assert spark.read.parquet(str(tmp_path / "again/quarantine")).count() == 0
