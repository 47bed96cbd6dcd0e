"""Streaming jobs over increments with a restart equal the batch results."""

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewatch.operators.combine import build_fact
from tidewatch.sources import camera, raw, sensors


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: str(t[:3]))


def _same(a, b):
    """Row lists equal, floats to 1e-9 relative (sums depend on order)."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > 1e-9 * max(1.0, abs(y)):
                    return False
            elif x != y:
                return False
    return True


def _stage(df, stage_dir, name, parts):
    """Split ``df`` in upload order into ``parts`` single files; return paths."""
    order = ["ingested_at"] + [c for c in df.columns if c != "ingested_at"]
    ordered = df.withColumn("_q", F.ntile(parts).over(
        Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])))
    files = []
    for i in range(1, parts + 1):
        tmp = os.path.join(stage_dir, f"{name}-{i:03d}.dir")
        ordered.filter(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(tmp)
        part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
        files.append((part, f"{name}-{i:03d}.parquet"))
    return files


def _arrive(files, landing):
    for src, name in files:
        os.rename(src, os.path.join(landing, name))


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    photos = raw.read_table(spark, base, "camera_photos")
    # Some photos are uploaded again much later (exact copies, later upload).
    resent = photos.orderBy("obs_id").limit(25).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 400 DAYS"))
    return (photos.unionByName(resent), raw.read_table(spark, base, "gate_sensor_readings"),
            raw.read_table(spark, base, "species_aliases"))


def test_stream_over_a_folder_of_parts(spark, data_dir, tmp_path):
    from tidewatch.plans import queries, streams
    logger = raw.read_table(spark, f"{data_dir}/sf0.001", raw.GATE_READINGS)
    logger.repartition(3).write.parquet(str(tmp_path / streams.READING_FILE))
    streamed = streams.stream_sensor_ingest(spark, str(tmp_path))
    times = sensors.readings(queries.logger(spark, str(tmp_path))).select("site_code", "ts").distinct()
    assert streamed.count() == times.count() > 0


def test_rewritten_folders_start_afresh(spark, data_dir, tmp_path):
    from tidewatch.plans import queries, streams
    base = str(tmp_path)
    logger, photos, aliases = (raw.read_table(spark, f"{data_dir}/sf0.001", t) for t in (
        raw.GATE_READINGS, raw.CAMERA_PHOTOS, raw.SPECIES_ALIASES))

    def readings():
        want = sensors.readings(queries.logger(spark, base)).groupBy("site_code", "ts").agg(F.count(F.lit(1)).alias("readings"))
        return _rows(streams.stream_sensor_ingest(spark, base).select("site_code", "ts", "readings")) == _rows(want)

    half = F.xxhash64(*logger.columns) % 2 == 0
    early = logger.filter(half)
    early.repartition(2).write.parquet(f"{base}/{streams.READING_FILE}")
    assert readings()
    logger.filter(~half).write.mode("append").parquet(f"{base}/{streams.READING_FILE}")
    assert readings()
    early.repartition(3).write.mode("overwrite").parquet(f"{base}/{streams.READING_FILE}")
    assert readings()

    photos.write.parquet(f"{base}/{streams.PHOTO_FILE}")
    for names in (aliases, aliases.withColumn("canonical", F.concat(F.lit("New "), "canonical"))):
        names.write.mode("overwrite").parquet(f"{base}/{streams.ALIAS_FILE}")
        got = streams.stream_camera_ingest(spark, base)
        want = camera.observations(photos, names)
        assert _rows(got.select("obs_id", "slot", "species")) == _rows(want.select("obs_id", "slot", "species"))
