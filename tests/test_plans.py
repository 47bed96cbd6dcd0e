"""Plan shape and invariance: no single-task steps, same answers at any layout."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import quantiles, rates, tides
from tidewatch.operators.combine import build_fact, ranked_observations, timeline
from tidewatch.operators.enrich import enrich, with_tidal_change
from tidewatch.plans import pipeline, queries, store
from tidewatch.sources import camera, raw, sensors


def _fact(spark, base, shuffled=False):
    photos = raw.read_table(spark, base, "camera_photos")
    logger = raw.read_table(spark, base, "gate_sensor_readings")
    if shuffled:
        photos = photos.repartition(5)
        logger = logger.repartition(3)
    obs = camera.observations(photos, raw.read_table(spark, base, "species_aliases"),
                              dedupe=False)
    return build_fact(obs, sensors.readings(logger))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_ordered_plans_never_use_one_partition(spark, base):
    fact = _fact(spark, base)
    for df in (fact, enrich(fact), tides.smooth_depth(fact), rates.activity_by_tide_level(fact)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tidal_change_of_a_fact_table_with_the_depth_before_needs_no_sort(spark):
    """Stretches of ten minutes end in gaps, short and long, between photos that share times."""
    def at(minute):
        return datetime(2024, 1, 1) + timedelta(minutes=minute)

    obs = spark.createDataFrame(
        [("A", at(m), 10 * m + k, 1, "Otter", 1.0, None) for m in range(60) for k in range(1 + m % 3)] + [("B", at(5), 1, 1, "Otter", 1.0, None)],
        "site_code string, ts timestamp_ntz, obs_id long, slot int, species string, count double, notes string")
    depths = {3: 1.0, 4: 1.5, 9: 2.5, 12: 2.0, 19: 3.0, 20: float("inf"), 21: 1.0, 58: 4.0}
    readings = spark.createDataFrame(
        [("A", at(m), None, None, None, d, None, None) for m, d in depths.items()],
        "site_code string, ts timestamp_ntz, " + ", ".join(f"{m} double" for m in sensors.MEASURE_NAMES))
    for limits in ({}, {"limit_rows": 3}, {"limit_minutes": 4}):
        found = with_tidal_change(build_fact(obs, readings, chunk_seconds=600, depth_before=True, **limits).localCheckpoint())
        assert "Window" not in _plan(found) and "Exchange" not in _plan(found)
        want = with_tidal_change(build_fact(obs, readings, chunk_seconds=600, **limits))
        assert found.columns == want.columns
        rows, expected = (sorted(map(str, x.select("site_code", "seq", "tidal_change_m_hr").collect())) for x in (found, want))
        assert rows == expected and sum("None" not in r for r in rows) > 20


def test_timeline_rows_pass_through_no_window_but_that_of_the_photos(spark):
    """Each window sorts all rows once more; only the few rows per stretch of time may go through others."""
    obs = spark.createDataFrame([], "site_code string, ts timestamp_ntz, obs_id long, slot int")
    ranked = ranked_observations(obs)
    assert _plan(ranked).count("Window [") == 1
    readings = spark.createDataFrame([], "site_code string, ts timestamp_ntz, depth double")
    rows = _plan(timeline(ranked, readings, measures=("depth",))).split("FlatMapGroupsInArrow")
    assert len(rows) == 2 and rows[1].count("Window [") == 1


def test_photos_without_copies_are_counted_without_a_sort(spark):
    obs = spark.createDataFrame(
        [("A", datetime(2024, 1, 1, k // 3), k, slot, "Otter", 1.0, None) for k in range(9) for slot in (1, 2)],
        "site_code string, ts timestamp_ntz, obs_id long, slot int, species string, count double, notes string")
    readings = spark.createDataFrame(
        [("A", datetime(2024, 1, 1, hour, 30), None, None, None, float(hour), None, None) for hour in range(4)],
        "site_code string, ts timestamp_ntz, " + ", ".join(f"{m} double" for m in sensors.MEASURE_NAMES))
    fact = build_fact(obs, readings, copies=False)
    assert _plan(fact).count("Window [") < _plan(build_fact(obs, readings)).count("Window [")
    assert sorted(map(str, fact.collect())) == sorted(map(str, build_fact(obs.union(obs), readings).collect()))


def test_values_of_a_site_meet_in_few_tasks_before_they_are_sketched(spark):
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        vals = spark.range(0, 4000, 1, 60).selectExpr("'A' as site_code", "1.0D as depth")
        dealt = quantiles._gathered(vals, ["site_code"])
        assert 1 < dealt.select(F.spark_partition_id()).distinct().count() <= quantiles.SKETCHES_PER_KEY
        assert "_part" in _plan(quantiles.approx_quantiles(vals, ["site_code"], "depth", {"median": 0.5}))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_the_phase_is_worked_out_once_per_row(spark, base):
    plan = _plan(tides.detection_by_phase(enrich(_fact(spark, base))))
    assert plan.count("ASIN(") == 1


def test_tide_analyses_write_no_enriched_table_but_read_the_kept_one(spark, base, tmp_path):
    for name in ("camera_photos", "gate_sensor_readings", "species_aliases"):
        raw.read_table(spark, base, name).write.parquet(raw.table_path(str(tmp_path), name))
    inputs = [raw.table_path(str(tmp_path), n) for n in ("camera_photos", "gate_sensor_readings", "species_aliases")]

    def found():
        return sorted(map(str, queries.detection_by_phase(spark, str(tmp_path)).collect()))

    alone = found()
    assert alone and store.kept(spark, "enriched", inputs) is None
    assert queries.enrich_fact_table(spark, str(tmp_path)).count() == queries.fact(spark, str(tmp_path)).count()
    assert store.kept(spark, "enriched", inputs) is not None
    assert "enriched-" in queries.enriched(spark, str(tmp_path)).inputFiles()[0] and found() == alone


def test_fact_is_the_same_at_any_partition_count_and_input_order(spark, base):
    want = sorted(map(tuple, _fact(spark, base).collect()), key=lambda t: (t[0], t[1]))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        got = sorted(map(tuple, _fact(spark, base, shuffled=True).collect()),
                     key=lambda t: (t[0], t[1]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-9 * max(1.0, abs(y))
            else:
                assert x == y


def test_copies_of_photos_are_dropped_without_aggregating_whole_sheet_rows(spark, base):
    assert "Aggregate" not in _plan(camera.parsed_photos(raw.read_table(spark, base, "camera_photos")))


def test_photos_are_parsed_once_for_the_full_run(spark, base, tmp_path, monkeypatch):
    class Built(Exception):
        pass

    def build(obs, readings):
        raise Built(_plan(obs))

    monkeypatch.setattr(pipeline, "build_fact", build)
    with pytest.raises(Built) as built:
        pipeline.run_full_analysis(spark, raw.read_table(spark, base, "camera_photos"), raw.read_table(
            spark, base, "gate_sensor_readings"), raw.read_table(spark, base, "species_aliases"), str(tmp_path / "out"))
    assert "Generate" not in str(built.value)
