"""Comparing Spark results with DuckDB results as unordered sets of rounded rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    return rows_of(tuple(r[c] for c in columns) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return rows_of(tuple(r[i] for i in idx) for r in data)


def assert_same(df: DataFrame, con, sql: str, tol: float = 1e-6) -> None:
    """``df`` and the SQL result hold the same rows (columns by name, doubles within ``tol``)."""
    columns = df.columns
    got, want = spark_rows(df, columns), duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, sql {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, f"{c}: {a} vs {b} in {g} / {w}"
                if a is not None:
                    assert abs(a - b) <= tol * max(1.0, abs(b)), f"{c}: {a} vs {b} in {g} / {w}"
            else:
                assert a == b, f"{c}: {a!r} vs {b!r} in {g} / {w}"
