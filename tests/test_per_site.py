"""Joins with per-site values, peaks of the rate matrices, exported sheets and resumed streams."""

import os
import re

import pytest

from tidewatch.operators import rates, tides
from tidewatch.operators.combine import build_fact
from tidewatch.operators.dims import join_per_key
from tidewatch.operators.enrich import enrich
from tidewatch.plans import streams
from tidewatch.session import saved
from tidewatch.sources import camera, raw, sensors


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    return saved(build_fact(
        camera.observations(raw.read_table(spark, base, "camera_photos"),
                            raw.read_table(spark, base, "species_aliases")),
        sensors.readings(raw.read_table(spark, base, "gate_sensor_readings"))), "fact-for-tests")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_per_key_tables_join_like_small_ones(spark, how):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", None)], "k string, v int")
    dim = spark.createDataFrame([("a", 10), ("b", 20), ("d", 30)], "k string, w int")
    small, large = (join_per_key(rows, dim, ["k"], how, max_rows=n) for n in (10, 2))
    assert small.columns == large.columns
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))


def test_fact_rows_are_never_hashed_by_site_alone(fact):
    for table in (enrich(fact), rates.with_tide_level(fact, rates.tide_quartiles(fact)),
                  rates.with_temperature_bin(fact, rates.temperature_edges(fact))):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(site_code#\d+, \d+\)", plan)
        assert "SortMergeJoin" not in plan


def test_peaks_are_those_of_the_rate_matrix(fact):
    enriched = saved(enrich(fact), "enriched-for-tests")
    rows = enriched.filter("tidal_state != 'Unknown'").toPandas()
    found = {(r.site_code, r.grouping): r for r in tides.peak_hypotheses(enriched).collect()}
    for grouping, column in (("simple", "simple_gate_state"), ("specific", "specific_gate_combo")):
        for site, part in rows.groupby("site_code"):
            matrix = part.groupby([column, "tidal_state"])["is_animal_detection"].mean().unstack().fillna(0)
            peak = found[site, grouping]
            assert peak.peak_gate_state == matrix.max(axis=1).idxmax()
            assert peak.peak_tidal_state == matrix.max(axis=0).idxmax()
            assert peak.peak_rate == pytest.approx(matrix.max().max())


def test_logger_sheet_with_export_headers(spark, tmp_path):
    # Made-up logger export.
    sheet = tmp_path / "logger.csv"
    head = ("DateTime,Air Temp [C],Gate Opening MTR [Degrees],Gate Opening Top Hinge [Degrees],"
            "Tidal Level Outside Tidegate [m],Tidal Level Inside Tidegate [m],Wind Speed [km/h]")
    sheet.write_text(f"{head}\n2023-05-01 10:00:00,11.5,40,3,1.25,0,7\n", encoding="utf-8")
    rows = raw.read_sheet(spark, str(sheet), "csv").selectExpr("'S' as site_code", "*")
    (row,) = sensors.readings(rows).collect()
    assert row[2:8] == (11.5, 40.0, 3.0, 1.25, None, 7.0)
    with pytest.raises(ValueError, match="wind"):
        sensors.readings(rows.withColumnRenamed("wind_kmh", "wind_knots"))


def test_stream_resumes_with_new_part_files(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    photos = raw.read_table(spark, base, "camera_photos")
    aliases = raw.read_table(spark, base, "species_aliases")
    aliases.write.parquet(str(tmp_path / "species_aliases.parquet"))
    folder = tmp_path / "camera_photos.parquet"
    late = photos.filter("obs_id % 2 = 0")
    late.write.parquet(str(folder))
    want = camera.observations(late, aliases)
    assert streams.stream_camera_ingest(spark, str(tmp_path)).count() == want.count()
    photos.filter("obs_id % 2 = 1").write.mode("append").parquet(str(folder))
    got, want = streams.stream_camera_ingest(spark, str(tmp_path)), camera.observations(photos, aliases)
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
    assert streams._camera_run(spark, str(tmp_path)) == streams._camera_run(spark, str(tmp_path))
