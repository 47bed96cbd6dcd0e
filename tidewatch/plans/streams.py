"""Streaming jobs run to completion over a folder of tables.

Each function starts its stream over the table file in ``base_dir`` with an
``availableNow`` trigger, waits until every available row is processed and
returns the resulting table. State and checkpoints go to a folder under the
session's working folder that belongs to the job and its input, so a second call
resumes where the first one stopped. Run continuously, the same jobs use a
processing-time trigger over a landing folder that receives new files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewatch.plans import queries as q
from tidewatch.plans.store import fingerprint, table_files
from tidewatch.session import work_dir
from tidewatch.sources import raw
from tidewatch.streaming import ingest

PHOTO_FILE = f"{raw.CAMERA_PHOTOS}.parquet"
READING_FILE = f"{raw.GATE_READINGS}.parquet"
ALIAS_FILE = f"{raw.SPECIES_ALIASES}.parquet"


def landing(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Folder to watch and file names to take, for a table stored as one file or as a folder of parts."""
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base_dir}/{name}")
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (f"{base_dir}/{name}", "*") if files.getFileStatus(table).isDirectory() else (base_dir, name)


def _finish(spark: SparkSession, label: str, base_dir: str, streamed: list[str], fixed: list[str],
            start: Callable[[str], StreamingQuery]) -> str:
    """Run a job over all files that it hasn't seen; returns the folder of its results and progress.

    The ``streamed`` tables may receive further files, which later calls add. If a
    file that the job has seen is gone or replaced, or one of the ``fixed`` tables has
    changed, earlier results no longer hold, and the job starts afresh in a new folder.
    """
    tables = fingerprint(spark, [f"{base_dir}/{n}" for n in fixed])
    key = hashlib.sha1(f"{base_dir} {streamed} {tables}".encode()).hexdigest()[:16]

    def files() -> DataFrame:
        return spark.createDataFrame([(n, f) for n in streamed for f in table_files(spark, f"{base_dir}/{n}")],
                                     "table string, file string")

    present = files()
    for attempt in count():
        out = f"{work_dir(spark)}/{label}-{key}-{attempt}"
        seen = ingest.rows_so_far(spark, f"{out}/inputs")
        if seen is None or seen.join(present, ["table", "file"], "left_anti").isEmpty():
            break
    present.write.mode("append").parquet(f"{out}/inputs")
    start(out).awaitTermination()
    # Files may have come between the first look and the start.
    files().join(present, ["table", "file"], "left_anti").write.mode("append").parquet(f"{out}/inputs")
    return out


def _camera_run(spark: SparkSession, base_dir: str) -> str:
    return _finish(spark, "camera-stream", base_dir, [PHOTO_FILE], [ALIAS_FILE], lambda out: ingest.start_camera_ingest(
        spark, *landing(spark, base_dir, PHOTO_FILE), q.photos(spark, base_dir).schema, q.aliases(spark, base_dir), out,
        f"{out}/_checkpoint"))


def stream_camera_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _camera_run(spark, base_dir)
    return ingest.current_observations(spark, f"{out}/observations")


def daily_detections_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _camera_run(spark, base_dir)
    return ingest.current_daily_detections(spark, f"{out}/daily")


def stream_sensor_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _finish(spark, "sensor-stream", base_dir, [READING_FILE], [], lambda out: ingest.start_sensor_ingest(
        spark, *landing(spark, base_dir, READING_FILE), q.logger(spark, base_dir).schema, out, f"{out}/_checkpoint"))
    return ingest.current_readings(spark, f"{out}/readings")


def refresh_fact_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _finish(spark, "fact-refresh", base_dir, [PHOTO_FILE, READING_FILE], [ALIAS_FILE],
                  lambda out: ingest.start_fact_refresh(
                      spark, *landing(spark, base_dir, PHOTO_FILE), q.photos(spark, base_dir).schema,
                      *landing(spark, base_dir, READING_FILE), q.logger(spark, base_dir).schema,
                      q.aliases(spark, base_dir), out, f"{out}/_checkpoint"))
    return ingest.current_fact(spark, f"{out}/fact")
