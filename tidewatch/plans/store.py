"""Materialized intermediate tables shared by the analyses of one session.

Almost every analysis starts from the fact table, and the tide analyses
from its enriched form. Building either takes several shuffles, so the
first request in a session writes it as Parquet under the session's
working folder (``spark.checkpoint.dir``) and later requests read it back.
Entries are keyed by the input paths together with their sizes and
modification times, so changed inputs are never answered from an old
table. Writing a table also cuts the lineage of the plans built on it.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import new_run_dir

_LOCK = threading.RLock()
_TABLES: dict[tuple, str] = {}


def table_files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of each data file of a table, which is a file or a flat folder of files."""
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(table)
    return [f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files
            if not f.getPath().getName().startswith(("_", "."))]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the tables' paths and of their files' names, sizes and times, on any file system."""
    found = [x for p in sorted(paths) for x in (p, *table_files(spark, p))]
    return hashlib.sha1("\n".join(found).encode()).hexdigest()


def _key(spark: SparkSession, name: str, inputs: list[str]) -> tuple:
    return id(spark._jsparkSession), name, fingerprint(spark, inputs)


def kept(spark: SparkSession, name: str, inputs: list[str]) -> DataFrame | None:
    """Table ``name`` if this session has written it from ``inputs`` as they are now."""
    path = _TABLES.get(_key(spark, name, inputs))
    return spark.read.parquet(path) if path else None


def materialized(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame],
                 written: Callable[[], None] | None = None) -> DataFrame:
    """Return table ``name`` built from ``inputs``, writing it once per session.

    ``written`` is called after the table has been written.
    """
    key = _key(spark, name, inputs)
    with _LOCK:
        path = _TABLES.get(key)
        if path is None:
            path = new_run_dir(spark, name) + "/table"
            build().write.mode("errorifexists").parquet(path)
            _TABLES[key] = path
            if written:
                written()
    return spark.read.parquet(path)
