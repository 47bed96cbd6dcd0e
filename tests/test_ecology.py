"""Occupancy, activity overlap, hot spots and modelled tides against plain computations on made-up rows."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest

from tidewatch.operators.daytimes import species_activity_overlap
from tidewatch.operators.harmonics import SPEEDS, predict_tides
from tidewatch.operators.occupancy import occupancy_model
from tidewatch.operators.regions import EARTH_KM, detection_hot_spots

START = datetime(2023, 3, 1)


def log_likelihood(weeks_by_site, occupancy, daily):
    total = 0.0
    for weeks in weeks_by_site:
        p = occupancy
        for days, detected in weeks:
            missed = (1 - daily) ** days
            p *= 1 - missed if detected else missed
        total += math.log(max(p + (0 if any(d for _, d in weeks) else 1 - occupancy), 1e-300))
    return total


def test_occupancy_reaches_the_highest_likelihood(spark):
    rng, weeks = random.Random(5), {}
    for species, used, daily in (("common", 0.9, 0.5), ("rare", 0.4, 0.02), ("always", 0.5, 1.0)):
        for site in range(30):
            there = rng.random() < used
            weeks[species, site] = [(d, there and rng.random() < 1 - (1 - daily) ** d)
                                    for d in (rng.randint(1, 7) for _ in range(rng.randint(1, 12)))]
    for site in range(30):  # a single detection
        weeks["once", site] = [(3, site == 4), (7, False)]
    rows = [(f"s{site}", date(2023, 1, 2) + timedelta(weeks=i), species, d, found)
            for (species, site), ws in weeks.items() for i, (d, found) in enumerate(ws)]
    history = spark.createDataFrame(rows, "site_code string, week_start date, species string, survey_days long, detected boolean")
    got = {r.species: r for r in occupancy_model(history).collect()}
    assert set(got) == {"common", "rare", "always", "once"}
    grid = [i / 60 for i in range(1, 61)]
    for species, r in got.items():
        mine = [ws for (s, _), ws in weeks.items() if s == species]
        seen = sum(any(d for _, d in ws) for ws in mine)
        assert (r.sites, r.sites_detected, r.naive_occupancy) == (30, seen, seen / 30)
        assert r.log_likelihood == pytest.approx(log_likelihood(mine, r.occupancy, r.daily_detection), abs=1e-6)
        best = max(log_likelihood(mine, o, d) for o, d in product(grid, [*grid, 0.001, 0.002, 0.004, 0.008]))
        assert r.log_likelihood >= best - 1e-6
    assert got["always"].daily_detection == pytest.approx(1)
    assert got["always"].occupancy == pytest.approx(got["always"].naive_occupancy)


def test_overlap_equals_dense_integration(spark):
    rng = random.Random(6)
    hours = {"day": [rng.gauss(12, 2) % 24 for _ in range(50)], "night": [rng.gauss(0, 1) % 24 for _ in range(40)],
             "noon": [12.0], "midnight": [0.0], "just before": [23 + 50 / 60], "just after": [10 / 60]}
    rows = [(s, START + timedelta(days=i, hours=h)) for s, hs in hours.items() for i, h in enumerate(hs)]
    visits = spark.createDataFrame(rows, "species string, started_at timestamp_ntz")
    got = {(r.species_a, r.species_b): r for r in species_activity_overlap(visits).collect()}
    assert set(got) == {(a, b) for a in hours for b in hours if a < b}
    t = np.arange(0, 24, 0.002)
    curve = {s: np.exp(10 * np.cos(2 * np.pi * (t[:, None] - np.array(hs)) / 24)).mean(axis=1) for s, hs in hours.items()}
    for (a, b), r in got.items():
        want = np.minimum(curve[a] / curve[a].sum(), curve[b] / curve[b].sum()).sum()
        assert r.overlap == pytest.approx(want, rel=2e-3), (a, b)
        assert (r.visits_a, r.visits_b) == (len(hours[a]), len(hours[b]))
    assert species_activity_overlap(visits.filter("species = 'x'")).count() == 0


def test_hot_spots_cross_the_date_line_and_the_pole(spark):
    places = {"east": (10.0, 179.9), "west": (10.0, -179.9), "pole": (89.9, 10.0), "beyond": (89.9, -170.0),
              "far": (-40.0, 5.0), "same": (-40.0, 5.0), "lost": (None, 5.0), "nan": (float("nan"), 5.0), "wrong": (95.0, 5.0)}
    sites = spark.createDataFrame([(k, *v) for k, v in places.items()], "site_code string, latitude double, longitude double")
    rows = [(s, "Mink" if i < n else None, None if i < n else "No animals detected")
            for n, s in enumerate(places) for i in range(10)]
    photos = spark.createDataFrame(rows, "site_code string, species string, notes string")
    got = {r.site_code: r for r in detection_hot_spots(sites, photos).collect()}
    pct = {s: 10.0 * n for n, s in enumerate(places) if s not in ("lost", "nan", "wrong")}
    assert {s: r.detection_pct for s, r in got.items()} == pytest.approx(pct)
    pairs = {"east": "west", "west": "east", "pole": "beyond", "beyond": "pole", "far": "same", "same": "far"}
    m, s, n = np.mean(list(pct.values())), np.std(list(pct.values())), 6
    for site, other in pairs.items():
        near = (pct[site] + pct[other]) / 2
        assert got[site].neighbours == 1 and got[site].neighbourhood_pct == pytest.approx(near)
        assert got[site].z_score == pytest.approx(2 * (near - m) / (s * math.sqrt((n * 2 - 4) / (n - 1))))
    everywhere = detection_hot_spots(sites, photos, math.pi * EARTH_KM + 1).collect()
    assert {(r.neighbours, r.z_score) for r in everywhere} == {(5, None)}


def test_tides_are_recovered_and_predicted(spark):
    def level(ts):
        hours = (ts - START).total_seconds() / 3600
        return 1.5 + sum(math.cos(math.radians(s) * hours - i) / (i + 1) for i, s in enumerate(SPEEDS))

    times = [START + timedelta(minutes=37 * i) for i in range(1300)]
    rows = [("a", t, level(t) + e) for t in times for e in (-0.1, 0.1)] + [("a", times[5] + timedelta(minutes=1), None)]
    rows += [("short", t, level(t)) for t in times if t < START + timedelta(days=29)]
    rows += [("noon only", START + timedelta(days=i), 1.0) for i in range(60)]
    readings = spark.createDataFrame(rows, "site_code string, ts timestamp_ntz, depth double")
    asked = [START + timedelta(days=d, minutes=7) for d in (-3, 0, 10, 33, 200)]
    photos = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(product(("a", "short", "noon only", "none"), [*asked, None]))],
                                   "obs_id long, site_code string, ts timestamp_ntz")
    got = {r.ts: r for r in predict_tides(photos, readings).collect()}
    assert {r.site_code for r in got.values()} == {"a"} and set(got) == set(asked)
    for ts, r in got.items():
        step = timedelta(seconds=30)
        assert r.predicted_depth == pytest.approx(level(ts), abs=1e-6)
        assert r.predicted_change_m_per_hour == pytest.approx((level(ts + step) - level(ts - step)) * 60, abs=1e-4)
