"""stockplan: daily sales panels to forecasts and stocking decisions, on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``sources``    loading and validating raw sales loads, CSV feed files and run documents;
* ``functions``  column expressions shared by the operators (error metrics, calendar parts);
* ``operators``  panel shaping, profiling, features, forecasts, scoring, stock policies and ledgers;
* ``plans``      ready-made jobs that read a folder of tables and run one analysis end to end;
* ``streaming``  Structured Streaming jobs that keep the panel and its totals current.
"""

KEYS = ("store", "item")
"""Columns that identify one daily series."""

__all__ = ["KEYS"]
