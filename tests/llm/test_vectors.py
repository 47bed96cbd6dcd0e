import numpy as np
from pyspark.sql import functions as F

from tidewatch.llm import nearest
from tidewatch.llm.near_vectors import near_vectors
from tidewatch.llm.nearest import hilbert, nearest_vectors


def made_up_vectors(seed):
    """Random directions, copies with a little noise, equal ones and unusable ones."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(300, 24))
    near = base[rng.integers(0, 40, 260)] + rng.normal(size=(260, 24)) * rng.choice([0.0, 0.1, 0.25], (260, 1))
    x = np.concatenate([base, near]).astype(np.float32)
    rows = [(i, [float(v) for v in r], int(rng.integers(0, 3)) if i % 50 else None, "x") for i, r in enumerate(x)]
    return rows + [(900, None, 1, "x"), (901, [0.0] * 24, 1, "x"), (902, [float("nan")] * 24, 1, "x"),
                   (903, [1.0] * 23 + [None], 1, "x"), (904, [1.0], 1, "x")]


SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def test_links_match_brute_force(spark):
    rows = made_up_vectors(1)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = np.array([r[1] for r in rows[:560]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([-1 - i if r[2] is None else r[2] for i, r in enumerate(rows[:560])])
    link = (x @ x.T >= 0.93) & (label[:, None] == label)
    group = np.arange(560)
    for _ in range(560):
        group = np.where(link, group, 999).min(1)
    assert len(got) == len(rows)
    for i in range(560):
        assert got[i] == (link[i].sum() - 1, group[i], group[i] == i)
    assert all(got[i] == (0, i, True) for i in range(900, 905))
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_recall(spark):
    rows = made_up_vectors(2)
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0).collect()
    x = np.array([r[1] for r in rows[:560]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 560, 7):
        near = x @ x[q]
        near[q] = -9
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], near[[r.vec_id for r in own]])
        hits += sum(r.score >= np.sort(near)[-5] - 1e-12 for r in own)
    assert hits >= 0.9 * 5 * 80
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert nearest_vectors(spark.createDataFrame(rows[:3], SCHEMA), F.lit(True)).count() == 6


def test_hilbert_steps_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_many_equal_vectors_are_searched_in_blocks(spark, monkeypatch):
    top = nearest._top

    def bounded(queries, rows, k):
        assert len(rows) <= 3 * nearest.STRETCH
        return top(queries, rows, k)

    monkeypatch.setattr(nearest, "_top", bounded)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 1000)
    try:
        rows = spark.range(8000).selectExpr("id AS vec_id", "array(1f, 2f, 3f, if(id < 7000, 4f, -id)) AS embedding")
        found = nearest_vectors(rows, F.col("vec_id").isin(2, 6000)).collect()
    finally:
        spark.conf.set(batch, before)
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {
        (q, i + 1, v) for q, near in ((2, (0, 1, 3, 4, 5)), (6000, range(5))) for i, v in enumerate(near)}


def test_each_length_is_compared_within_itself(spark):
    rows = spark.createDataFrame(
        [(i, [float(i), 1.0, 2.0], 1, "x") for i in range(6)] + [(i, [1.0, 5.0], 1, "x") for i in (10, 11)], SCHEMA)
    links = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(rows).collect()}
    assert (links[10], links[11]) == ((1, 10, True), (1, 10, False))
    found = nearest_vectors(rows, F.col("vec_id").isin(0, 11)).collect()
    assert {r.vec_id for r in found if r.query_id == 0} == {1, 2, 3, 4, 5}
    assert [(r.rank, r.vec_id) for r in found if r.query_id == 11] == [(1, 10)]


def test_clustered_vectors_are_found_in_few_of_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(nearest, "STRETCH", 50)
    widths, width = [], nearest.search_width
    monkeypatch.setattr(nearest, "search_width", lambda *a: widths.append((*width(*a), a[1])) or widths[-1][:2])
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 32))[rng.integers(0, 60, 6000)] + 0.2 * rng.normal(size=(6000, 32))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(rows, F.col("vec_id") % 50 == 0).collect()}
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = {(q, int(v)) for q in range(0, 6000, 50) for v in np.argsort(-(x @ x[q]))[1:6]}
    assert len(found & near) >= 0.9 * len(near)
    (curves, reach, ranges), = widths
    assert ranges == 120 and curves * (2 * reach + 1) < ranges / 2


def test_search_never_meets_more_than_the_table():
    rng = np.random.default_rng(3)
    for ranges in (1, 2, 50, 4000):
        curves, reach = nearest.search_width(rng.integers(0, ranges, (500, 4)), ranges)
        assert curves * min(2 * reach + 1, ranges) <= ranges
    assert nearest.search_width(np.zeros((0, 4), int), 9) == (4, 0)
