"""Where jobs write their tables.

Jobs that write tables (the clean panel, quarantines, ledgers, streaming state) put them under the
session's shared checkpoint folder, ``spark.checkpoint.dir``, which on a cluster names storage all
executors can reach. On a local master with no such setting a fresh folder is created and recorded
in the session, so tests and single-machine runs need no setup.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_KEY = "spark.checkpoint.dir"
_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    path = spark.conf.get(_KEY, None) or sc.getConf().get(_KEY, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_KEY} to a folder on shared storage that every executor can reach")
        if sc.applicationId not in _LOCAL_DIRS:
            _LOCAL_DIRS[sc.applicationId] = tempfile.mkdtemp(prefix="stockplan-")
        path = _LOCAL_DIRS[sc.applicationId]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def table_dir(spark: SparkSession, *parts: str) -> str:
    """Path of one written table under the shared folder."""
    base = shared_dir(spark)
    sep = "/" if "://" in base else os.sep
    return sep.join([base.rstrip("/"), "stockplan", *parts])
