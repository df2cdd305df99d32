"""Parsing store feed files delivered as raw text lines.

Each file's first line (smallest line number) is its header; data lines are bound to columns by the
header's names, not by position, since files order their columns differently. Everything runs as
built-in string functions on Spark: the headers are one aggregate per file joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_FIELDS = ("date", "store", "item", "sales")
"""Column names a feed header must contain, matched case-insensitively."""

_INTEGER = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$|^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
_BOM = "\ufeff"


def _strip(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _header_names(header: Column) -> Column:
    cleaned = F.regexp_replace(header, "^" + _BOM, "")
    return F.transform(F.split(cleaned, ","), lambda n: F.lower(_strip(n)))


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_name, header_no, header): the line with the smallest number of each file."""
    return lines.groupBy("file_name").agg(F.min("line_no").alias("header_no"), F.min_by("line", "line_no").alias("header"))


def bind_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines with their file's header: file_name, line_no, line, header_no and ``pos_<field>`` (1-based, 0 if absent).

    ``headers`` come from ``file_headers``, by default of these lines. The headers themselves are dropped.
    """
    headers = file_headers(lines) if headers is None else headers
    names = _header_names(F.col("header"))
    headers = headers.select(
        "file_name", "header_no",
        *[F.array_position(names, f).cast("int").alias(f"pos_{f}") for f in FEED_FIELDS],
        F.size(names).alias("header_fields"),
    )
    return lines.join(headers, "file_name").filter(F.col("line_no") > F.col("header_no"))


def parse_bound(bound: DataFrame) -> DataFrame:
    """Validate and type each data line of ``bind_lines``; ``reason`` is null for valid lines.

    Lines empty after trimming are dropped. A valid line has exactly four comma-separated fields;
    after trimming, date is YYYY-MM-DD or YYYY/MM/DD, and store, item and sales are integers.
    """
    rows = bound.filter(_strip(F.col("line")) != "")
    fields = F.split(F.col("line"), ",", -1)
    n = F.size(fields)

    def field(name: str) -> Column:
        pos = F.col(f"pos_{name}")
        return F.when(pos > 0, _strip(F.try_element_at(fields, pos)))

    date_text = field("date")
    store_text, item_text, sales_text = field("store"), field("item"), field("sales")
    date = F.when(date_text.rlike(_DATE), F.try_to_date(F.regexp_replace(date_text, "/", "-"), "yyyy-MM-dd"))

    def integer(text: Column) -> Column:
        return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))

    store, item, sales = integer(store_text), integer(item_text), integer(sales_text)
    header_ok = (F.col("header_fields") == 4) & (F.least(*[F.col(f"pos_{f}") for f in FEED_FIELDS]) > 0)
    reason = (
        F.when(~header_ok, F.lit("header does not name date, store, item and sales"))
        .when(n != 4, F.concat(F.lit("expected 4 fields, found "), n.cast("string")))
        .when(date.isNull(), F.lit("bad date"))
        .when(store.isNull(), F.lit("bad store"))
        .when(item.isNull(), F.lit("bad item"))
        .when(sales.isNull(), F.lit("bad sales"))
    )
    return rows.select(
        "file_name", "line_no", "line", "header_no",
        store.alias("store"), item.alias("item"), date.alias("date"), sales.alias("sales"),
        reason.alias("reason"),
    )


def last_lines(valid: DataFrame) -> DataFrame:
    """One row per (file_name, store, item, date): the valid line with the largest number."""
    return valid.groupBy("file_name", "store", "item", "date").agg(
        F.max(F.struct(F.col("line_no"), F.col("sales"))).alias("_w")
    ).select(
        "file_name", "store", "item", "date",
        F.col("_w.sales").alias("sales"), F.col("_w.line_no").cast("int").alias("line_no"),
    )


def ingest_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed feed rows and the quarantine of invalid lines.

    Rows: one per (file_name, store, item, date) among valid lines, the largest line number winning
    within a file. Quarantine: file_name, line_no, line and reason.
    """
    parsed = parse_bound(bind_lines(lines))
    rows = last_lines(parsed.filter(F.col("reason").isNull()))
    bad = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return rows, bad
