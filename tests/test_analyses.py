"""Analyses against plain pandas / numpy computations of the same rules."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from tidewatch.operators import rates, tides
from tidewatch.operators.combine import build_fact
from tidewatch.operators.enrich import enrich
from tidewatch.operators.quantiles import exact_quantiles
from tidewatch.sources import camera, raw, sensors


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    obs = camera.observations(raw.read_table(spark, base, "camera_photos"),
                              raw.read_table(spark, base, "species_aliases"), dedupe=False)
    rd = sensors.readings(raw.read_table(spark, base, "gate_sensor_readings"))
    return build_fact(obs, rd).cache()


@pytest.fixture(scope="module")
def fact_pd(fact):
    return fact.toPandas().sort_values(["site_code", "seq"]).reset_index(drop=True)


def close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= tol * max(1.0, abs(a))


@pytest.mark.parametrize("block", [1_000_000, 97])
def test_enrich_matches_pandas(fact, fact_pd, block):
    got = enrich(fact, rows_per_block=block).toPandas() \
        .sort_values(["site_code", "seq"]).reset_index(drop=True)
    for site, g in fact_pd.groupby("site_code"):
        e = got[got.site_code == site]
        change = g.depth.diff().to_numpy() * 2
        med = g.depth.median()
        state = np.select([change > 0.05, change < -0.05,
                           (np.abs(change) <= 0.05) & (g.depth >= med),
                           (np.abs(change) <= 0.05) & (g.depth < med)],
                          ["Rising", "Falling", "High Slack", "Low Slack"], default="Unknown")
        assert list(e.tidal_state) == list(state)
        assert all(close(a, b) for a, b in zip(e.tidal_change_m_hr, change))
        h = (g.depth - g.depth.min()) / (g.depth.max() - g.depth.min())
        phase = np.arcsin(2 * h - 1) / np.pi + 0.5
        assert all(close(a, b) for a, b in zip(e.tidal_phase, phase))
        labels = [f"{i / 12:.2f}-{(i + 1) / 12:.2f}" for i in range(12)]
        pb = pd.cut(phase, bins=np.linspace(0, 1, 13), labels=labels, include_lowest=True)
        assert [None if pd.isna(x) else x for x in pb] == \
            [None if x is None else x for x in e.phase_bin]
        mtr = pd.cut(g.mtr_deg, [-1, 5, 39, 63, 88],
                     labels=["Closed", "Partially Open", "Open", "Wide Open"])
        assert [None if pd.isna(x) else x for x in mtr] == list(e.mtr_class)


def test_exact_quantiles_match_pandas(fact, fact_pd):
    q = exact_quantiles(fact, ["site_code"], "depth", {"q25": 0.25, "q5": 0.5, "q75": 0.75},
                        accuracy=50).toPandas()
    for site, g in fact_pd.groupby("site_code"):
        r = q[q.site_code == site].iloc[0]
        assert r.n == g.depth.notna().sum()
        for name, p in (("q25", .25), ("q5", .5), ("q75", .75)):
            assert close(r[name], g.depth.quantile(p), 1e-12)


def test_temperature_bins_match_pandas_cut(fact, fact_pd):
    got = rates.activity_by_temperature(fact).toPandas()
    for site, g in fact_pd.groupby("site_code"):
        t = g[g.air_temp_c.notna()]
        cats, edges = pd.cut(t.air_temp_c, 5, retbins=True, labels=False)
        want = t.assign(bin=cats + 1).groupby("bin").agg(
            rows=("seq", "size"), cam=("has_camera_data", "sum"))
        mine = got[got.site_code == site].set_index("bin").sort_index()
        assert list(mine.index) == list(want.index)
        assert list(mine.rows) == list(want.rows)
        assert list(mine.camera_rows) == list(want.cam)
        for b, r in mine.iterrows():
            assert close(r.bin_lo, edges[b - 1], 1e-12) and close(r.bin_hi, edges[b], 1e-12)


def test_tide_levels_match_pandas(fact, fact_pd):
    got = rates.activity_by_tide_level(fact).toPandas()
    for site, g in fact_pd.groupby("site_code"):
        d = g[g.depth.notna()]
        q25, q75 = d.depth.quantile(.25), d.depth.quantile(.75)
        lvl = np.where(d.depth <= q25, "Low Tide", np.where(d.depth <= q75, "Mid Tide", "High Tide"))
        want = d.assign(level=lvl).groupby("level").size()
        mine = got[got.site_code == site].set_index("tide_level").rows
        assert dict(mine) == dict(want)


@pytest.mark.parametrize("block", [1_000_000, 50])
def test_smooth_depth_matches_rolling(fact, fact_pd, block):
    got = tides.smooth_depth(fact, rows_per_block=block).toPandas() \
        .sort_values(["site_code", "seq"])
    for site, g in fact_pd.groupby("site_code"):
        want = g.depth.rolling(25, center=True).mean().to_numpy()
        mine = got[got.site_code == site].depth_smoothed.to_numpy()
        assert all(close(a, b) for a, b in zip(mine, want))


def _brute_extrema(s: np.ndarray, distance: int):
    n = len(s)
    peaks = []
    i = 1
    while i < n - 1:
        if s[i - 1] < s[i]:
            j = i
            while j + 1 < n and s[j + 1] == s[i]:
                j += 1
            if j + 1 < n and s[j + 1] < s[i]:
                peaks.append((i + j) // 2)
            i = j + 1
        else:
            i += 1
    order = sorted(peaks, key=lambda p: (-s[p], p))
    removed, kept = set(), []
    for p in order:
        if p in removed:
            continue
        kept.append(p)
        removed.update(q for q in peaks if abs(q - p) < distance)
    return sorted(kept)


@pytest.mark.parametrize("block", [1_000_000, 211])
def test_tide_extrema_match_greedy(fact, fact_pd, block):
    got = tides.tide_extrema(fact, rows_per_block=block).toPandas()
    for site, g in fact_pd.groupby("site_code"):
        s = g.depth.rolling(25, center=True).mean().round(6).fillna(0).to_numpy()
        seqs = g.seq.to_numpy()
        for kind, series in (("high", s), ("low", -s)):
            want = [int(seqs[p]) for p in _brute_extrema(series, 20)]
            mine = sorted(got[(got.site_code == site) & (got.kind == kind)].seq.astype(int))
            assert mine == want, (site, kind)


def test_tide_extrema_of_noisy_and_rising_series(spark):
    # Made-up depths: noise alone, and noise on a rise, where every peak tops the one before.
    rng = np.random.default_rng(8)
    noise = rng.normal(size=(2, 3000))
    series = {"noisy": noise[0], "rising": noise[1] + 0.1 * np.arange(3000)}
    frame = pd.DataFrame([(s, i + 1, pd.Timestamp("2024-01-01") + pd.Timedelta(minutes=30 * i), d)
                          for s, v in series.items() for i, d in enumerate(v)],
                         columns=["site_code", "seq", "ts", "depth"])
    fact = spark.createDataFrame(frame, "site_code string, seq long, ts timestamp_ntz, depth double")
    got = tides.tide_extrema(fact, rows_per_block=500).toPandas()
    for site, v in series.items():
        # The smoothing has its own test; ties after rounding must come out alike here.
        s = np.array([round(x, 6) for x in pd.Series(v).rolling(25, center=True).mean().fillna(0)])
        for kind, sign in (("high", 1), ("low", -1)):
            mine = sorted(got[(got.site_code == site) & (got.kind == kind)].seq)
            assert mine == [p + 1 for p in _brute_extrema(sign * s, 20)], (site, kind)


def _newton_logit(X, y, iters=100):
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ b))
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))))
    return b, se
