"""Ingest and fact table against the row-by-row pandas rules."""

import math
import os

import pandas as pd
import pytest

from tests import bruteforce as bf
from tidewatch.operators.combine import build_fact
from tidewatch.sources import camera, raw, sensors


def _odd_dir(data_dir):
    return os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    photos = raw.read_table(spark, base, "camera_photos")
    aliases = raw.read_table(spark, base, "species_aliases")
    logger = raw.read_table(spark, base, "gate_sensor_readings")
    return photos, aliases, logger


def _same(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    return a == b


def _compare(left: pd.DataFrame, right: pd.DataFrame, key, cols):
    left = left.sort_values(key).reset_index(drop=True)
    right = right.sort_values(key).reset_index(drop=True)
    assert len(left) == len(right)
    for c in cols:
        bad = [i for i, (a, b) in enumerate(zip(left[c].tolist(), right[c].tolist()))
               if not _same(a, b)]
        assert not bad, (c, left.loc[bad[:3]].to_dict("records"),
                         right.loc[bad[:3]].to_dict("records"))


def test_camera_ingest_matches_rules(spark, inputs):
    photos, aliases, _ = inputs
    alias_map = dict(aliases.toPandas().values.tolist())
    want = bf.ingest_camera(photos.toPandas(), alias_map)
    got = camera.observations(photos, aliases).toPandas()
    got["ts"] = pd.to_datetime(got["ts"]).dt.to_pydatetime()
    _compare(got, want, ["obs_id", "slot"],
             ["site_code", "camera", "ts", "species", "count", "notes",
              "water_temp_c", "ph", "salinity_psu"])


def test_sensor_ingest_matches_rules(spark, inputs):
    _, _, logger = inputs
    want = bf.ingest_sensors(logger.toPandas())
    got = sensors.readings(logger).drop("ingested_at").toPandas()
    assert len(got) == len(want)
    key = ["site_code", "ts"] + bf.MEASURES
    g = got.sort_values(key, na_position="first").reset_index(drop=True)
    w = want.sort_values(key, na_position="first").reset_index(drop=True)
    for c in bf.MEASURES:
        assert all(_same(a, b) for a, b in zip(g[c], w[c])), c


@pytest.mark.parametrize("chunk_seconds", [86_400, 3_600, 600])
def test_fact_matches_rules_at_any_chunk_width(spark, inputs, chunk_seconds):
    photos, aliases, logger = inputs
    obs = camera.observations(photos, aliases, dedupe=False)
    rd = sensors.readings(logger)
    got = build_fact(obs, rd, chunk_seconds=chunk_seconds).toPandas()
    want = bf.build_fact(camera.observations(photos, aliases).toPandas(),
                         rd.toPandas())
    _compare(got, want, ["site_code", "seq"],
             ["ts", "obs_id", "slot", "species", "count", "notes"] + bf.MEASURES
             + ["has_camera_data", "animal_detected", "is_animal_detection"])


def test_interpolation_fills_within_fifteen_rows(spark):
    # 31 photo times between two readings: only the middle one stays empty.
    from datetime import datetime, timedelta
    t0 = datetime(2024, 1, 1)
    rd = spark.createDataFrame(
        [("S", t0, 1.0), ("S", t0 + timedelta(hours=1), 2.0)],
        "site_code string, ts timestamp_ntz, depth double")
    for m in bf.MEASURES:
        if m != "depth":
            rd = rd.withColumn(m, rd["depth"] * 0)
    obs = spark.createDataFrame(
        [(i, "S", t0 + timedelta(seconds=60 + i), "X", 1.0, "") for i in range(31)],
        "obs_id long, site_code string, ts timestamp_ntz, species string, "
        "count double, notes string").withColumn("slot", __import__(
            "pyspark.sql.functions", fromlist=["lit"]).lit(1))
    fact = build_fact(obs, rd).orderBy("seq").toPandas()
    nulls = fact[fact.depth.isna()]
    assert list(nulls.seq) == [17]
