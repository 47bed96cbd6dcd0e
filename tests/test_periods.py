"""Name suggestions, the tidal cycle, original sheets and time-limited filling against plain computations."""

import os
import random

import pytest
from tidewatch.operators.combine import build_fact
from tidewatch.operators.names import species_name_suggestions
from tidewatch.session import saved
from tidewatch.sources import camera, raw, sensors


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_full_comparison(spark):
    known = [("great egret", "Ardea alba"), ("mink", "Neogale vison"), ("gull", "Larus"), ("gulls", "Larinae"),
             ("öre", "Örelia"), ("people", "Homo sapiens"), ("red-throated loon", "Gavia stellata")]
    rng, typed = random.Random(4), {"", " ", "GULLZ", "mnik", "xyz", "or", "Örelja", "ardea  alba", "larus"}
    for _ in range(300):  # made-up typing errors
        name = list(rng.choice(rng.choice(known)).lower())
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(name)) if name else 0
            name[at:at + rng.randint(0, 1)] = rng.choice(["", "e", "ö", " ", "rr"])
        typed.add("".join(name))
    names = spark.createDataFrame([(t, i) for i, t in enumerate(sorted(typed))] + [("  Mnik ", 5)],
                                  "raw_species string, rows long")
    got = {r.typed_name: r for r in species_name_suggestions(
        names, spark.createDataFrame(known, "alias string, canonical string")).collect()}
    choices = {(a, c) for a, c in known} | {(c.lower(), c) for _, c in known}
    assert set(got) == {t.strip().lower() for t in typed} - {""} - {a for a, _ in known}
    for name, row in got.items():
        d, _, canonical = min((edits(name, a), a, c) for a, c in choices)
        near = d <= len(name) / 4
        assert (row.suggestion, row.distance) == ((canonical, d) if near else (None, None)), name
    assert got["mnik"].rows == 5 + sorted(typed).index("mnik")


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    return saved(build_fact(
        camera.observations(raw.read_table(spark, base, "camera_photos"), raw.read_table(spark, base, "species_aliases")),
        sensors.readings(raw.read_table(spark, base, "gate_sensor_readings"))), "fact-for-tests")


def test_outages_are_filled_only_near_readings_in_time(spark):
    readings = spark.createDataFrame([("S", f"2023-05-01 {h}:00:00", v) for h, v in (("00", 1.0), ("10", 2.0))],
                                     "site_code string, ts string, depth double")
    readings = readings.selectExpr("site_code", "cast(ts as timestamp_ntz) ts", "depth", *[
        f"cast(null as double) {m}" for m in sensors.MEASURE_NAMES if m != "depth"])
    photos = spark.createDataFrame([(i, f"2023-05-01 {t}:00") for i, t in enumerate(["00:10", "05:00", "09:50"])],
                                   "obs_id long, ts string").selectExpr(
        "'S' site_code", "cast(ts as timestamp_ntz) ts", "obs_id", "1 slot", "'Gull' species", "1d count", "'' notes")
    depths = {limit: [r.depth is not None for r in build_fact(photos, readings, limit_minutes=limit).orderBy("seq").collect()]
              for limit in (None, 15)}
    assert depths == {None: [True] * 5, 15: [True, True, False, True, True]}
