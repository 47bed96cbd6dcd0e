"""Aggregate analyses against pandas recomputations over the same fact rows."""

import os

import numpy as np
import pandas as pd
import pytest
from tidewatch.operators import rates, species, tides
from tidewatch.operators.combine import build_fact
from tidewatch.operators.enrich import enrich
from tidewatch.operators.quantiles import approx_quantiles
from tidewatch.plans import queries
from tidewatch.sources import camera, raw, sensors


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    return (raw.read_table(spark, base, "camera_photos"),
            raw.read_table(spark, base, "gate_sensor_readings"),
            raw.read_table(spark, base, "species_aliases"))


@pytest.fixture(scope="module")
def fact(spark, inputs):
    photos, logger, aliases = inputs
    return build_fact(camera.observations(photos, aliases, dedupe=False),
                      sensors.readings(logger)).cache()


@pytest.fixture(scope="module")
def fpd(fact):
    return fact.toPandas().sort_values(["site_code", "seq"]).reset_index(drop=True)


def _by(df, keys):
    return df.set_index(keys).sort_index()


def test_gate_impact_lists_every_class(fact, fpd):
    got = _by(rates.gate_impact(fact).toPandas(), ["site_code", "category"])
    labels = ["Closed (0-5°)", "Partially Open (5-30°)", "Open (30-60°)", "Wide Open (>60°)"]
    for site, g in fpd.groupby("site_code"):
        cat = pd.cut(g.mtr_deg, [-1, 5, 30, 60, 90], labels=labels)
        for lab in labels:
            sel = g[cat == lab]
            row = got.loc[(site, lab)]
            assert row.rows == len(sel) and row.camera_rows == sel.has_camera_data.sum()


def test_calendar_counts(fact, fpd):
    got = rates.camera_counts_by_calendar(fact).toPandas()
    for site, g in fpd.groupby("site_code"):
        c = g[g.has_camera_data]
        ts = pd.to_datetime(c.ts)
        wk = got[(got.site_code == site) & (got.period == "weekday")].sort_values("ordinal")
        want = [int((ts.dt.dayofweek == d).sum()) for d in range(7)]
        assert list(wk.camera_rows) == want
        assert list(wk.label) == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                                  "Saturday", "Sunday"]
        hr = got[(got.site_code == site) & (got.period == "hour")].set_index("ordinal")
        assert dict(hr.camera_rows) == {int(k): int(v) for k, v in ts.dt.hour.value_counts().items()}


def test_species_rankings_and_shares(fact, fpd):
    det = fpd[fpd.is_animal_detection]
    top = species.top_species_by_events(fact, 10).toPandas()
    share = species.species_share_with_others(fact, 8).toPandas()
    summ = _by(species.species_summary(fact).toPandas(), ["site_code", "species"])
    for site, g in det.groupby("site_code"):
        ev = g.groupby("species").size().reset_index(name="n")
        ev = ev.sort_values(["n", "species"], ascending=[False, True],
                            key=lambda s: s if s.name == "n" else s.map(lambda x: x.encode()))
        assert list(top[top.site_code == site].sort_values("rank").species) == \
            list(ev.species[:10])
        sh = share[share.site_code == site]
        assert abs(sh.share.sum() - 1) < 1e-12 and sh.events.sum() == len(g)
        for sp, grp in g.groupby("species"):
            r = summ.loc[(site, sp)]
            assert r.detection_events == len(grp)
            assert abs(r.total_count - grp["count"].fillna(1).sum()) < 1e-9


def test_tidal_state_tables(fact):
    e = enrich(fact)
    epd = e.toPandas()
    known = epd[epd.tidal_state != "Unknown"]
    got = _by(tides.detection_by_tidal_state(e).toPandas(), ["site_code", "tidal_state"])
    for (site, st), g in known.groupby(["site_code", "tidal_state"]):
        r = got.loc[(site, st)]
        assert r.total_observations == len(g)
        assert r.detection_rate == round(g.is_animal_detection.mean(), 4)
    mat = tides.gate_tide_matrix(e).toPandas()
    mtr = known.assign(cat=pd.cut(known.mtr_deg, [-1, 5, 39, 63, 88], right=False,
                                  labels=["Closed (0-5°)", "Partially Open (5-39°)",
                                          "Open (39-63°)", "Wide Open (>63°)"]))
    for site, g in mtr.groupby("site_code"):
        piv = g.groupby(["cat", "tidal_state"], observed=True).is_animal_detection.mean() * 100
        m = mat[(mat.site_code == site) & (mat.gate == "mtr")]
        for _, r in m.iterrows():
            want = piv.get((r.category, r.tidal_state), 0.0)
            assert abs(r.detection_pct - want) < 1e-9
        assert set(m.category) == set(g.cat.dropna().unique())


def test_camera_counts_by_condition(fact, fpd):
    got = _by(rates.camera_counts_by_condition(fact).toPandas(), ["site_code", "dimension", "ordinal"])
    for site, g in fpd[fpd.has_camera_data].groupby("site_code"):
        low, high = g.depth.quantile([0.25, 0.75])
        want = {"gate": pd.cut(g.mtr_deg, [-1, 5, 39, 63, 88], labels=False) + 1,
                "tide": (1 + (g.depth > low) + (g.depth > high))[g.depth.notna()],
                "temperature": pd.cut(g.air_temp_c, 5, labels=False) + 1,
                "month": pd.to_datetime(g.ts).dt.month}
        for dimension, ordinal in want.items():
            mine = got.loc[(site, dimension)].camera_rows
            assert {i: n for i, n in mine.items() if n} == dict(ordinal.value_counts()), (site, dimension)
        assert list(got.loc[(site, "temperature")].index) == [1, 2, 3, 4, 5]


def _chi2(one, two):
    seen = pd.crosstab(one, two).to_numpy(float)
    dof = (seen.shape[0] - 1) * (seen.shape[1] - 1)
    due = np.outer(seen.sum(1), seen.sum(0)) / seen.sum()
    return (np.maximum(abs(seen - due) - 0.5 * (dof == 1), 0) ** 2 / due).sum() if dof else 0.0, dof


def test_approximate_quartiles_are_near_in_rank(fact, fpd):
    got = approx_quantiles(fact, ["site_code"], "depth", {"q25": 0.25, "q75": 0.75}).toPandas().set_index("site_code")
    for site, g in fpd.groupby("site_code"):
        depth = g.depth.dropna()
        assert got.loc[site, "n"] == len(depth)
        for name, p in (("q25", 0.25), ("q75", 0.75)):
            value, rank = got.loc[site, name], p * len(depth)
            assert (depth == value).any()
            off = max((depth < value).sum() + 1 - rank, rank - (depth <= value).sum())
            assert off <= max(1, 0.001 * len(depth))


def test_approximate_species_tables(spark, data_dir, fpd):
    base = os.path.join(data_dir, "sf0.001")
    seen = fpd[fpd.is_animal_detection]
    events = seen.species.value_counts()
    top = queries.approx_top_species(spark, base).toPandas().set_index("species").events
    assert dict(top) == dict(events[events > 0.01 * len(seen)])
    months = pd.to_datetime(seen.ts).dt.to_period("M").dt.start_time.dt.date
    want = seen.groupby(["site_code", months]).species.nunique()
    got = queries.approx_species_richness(spark, base).toPandas().set_index(["site_code", "month"]).n_species
    assert dict(got) == dict(want)
