"""Approximate nearest neighbours along shifted space-filling curves."""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import saved
from tidewatch.llm.vectors import directions, usable
from tidewatch.session import ship_package

log = logging.getLogger(__name__)

# Curves, dimensions and bits per dimension of each.
CURVES, DIMENSIONS, BITS = 4, 6, 10

# Vectors in a range of a curve, and the most ranges; beyond that, ranges grow with the table.
STRETCH, RANGES = 1000, 4096

# Queries that are also answered exactly, to learn how far to look, and the share of neighbours to reach.
PILOTS, REACH = 100, 0.97


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of grid cells (one per row) along a Hilbert curve."""
    x, size = cells.T.astype(np.int64).copy(), cells.shape[1]
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(size):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & bit, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, size):
        x[i] ^= x[i - 1]
    flip, bit = np.zeros(cells.shape[0], np.int64), 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    place = np.zeros(cells.shape[0], np.int64)
    for b in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | ((row ^ flip) >> b & 1)
    return place


def curve_keys(x: np.ndarray) -> np.ndarray:
    """Keys of directions on each curve: projected at random, shifted, and cut into a grid."""
    rng, keys = np.random.default_rng(5), []
    for _ in range(CURVES):
        axes = np.linalg.qr(rng.normal(size=(x.shape[1], min(DIMENSIONS, x.shape[1]))))[0]
        # Most coordinates of a random direction lie within four standard deviations.
        spread = np.clip(x @ axes * np.sqrt(x.shape[1]) / 8 + 0.5, 0, 1)
        cells = ((spread + rng.random(axes.shape[1])) / 2 * ((1 << BITS) - 1)).astype(np.int64)
        keys.append(hilbert(cells, BITS))
    return np.stack(keys, 1)


def _top(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows nearest to each query, ties to the smaller ``vec_id``."""
    parts = []
    if len(queries) and len(rows):
        rows = rows.sort_values("vec_id", ignore_index=True)
        ids, x = rows["vec_id"].to_numpy(), directions(rows["embedding"])
        for at in range(0, len(queries), 500):
            some = queries.iloc[at:at + 500]
            own = some["query_id"].to_numpy()
            near = directions(some["embedding"]) @ x.T
            near[own[:, None] == ids] = -np.inf
            best = np.argsort(-near, 1, kind="stable")[:, :k]
            parts.append(pd.DataFrame({"query_id": np.repeat(own, best.shape[1]), "vec_id": ids[best].ravel(),
                                       "score": np.take_along_axis(near, best, 1).ravel()}))
    found = pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return found[found["score"] > -np.inf]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_width(away: np.ndarray, ranges: int) -> tuple[int, int]:
    """Number of curves to search and of ranges on either side, to meet the fewest vectors.

    ``away`` holds how many ranges each known neighbour lies from its query, one
    column per curve. More curves need less width each where near vectors are near
    on some curve; where they are not, further curves only repeat comparisons.
    """
    if not len(away):
        return away.shape[1], 0
    width = np.quantile(np.minimum.accumulate(away, 1), REACH, axis=0, method="higher").astype(int)
    met = np.minimum(2 * width + 1, ranges) * np.arange(1, len(width) + 1)
    best = int(met.argmin())
    return best + 1, int(width[best])


def _candidates(rows: DataFrame, k: int) -> DataFrame:
    """What the queries among vectors of one length find on all curves, not yet merged."""

    @F.pandas_udf("array<long>")
    def keys(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(directions(embedding)))) if len(embedding) else pd.Series([], dtype=object)

    rows = saved(rows.withColumn("keys", keys("embedding")), "curves")
    ranges = min(max(1, rows.count() // STRETCH), RANGES)
    steps = [i / ranges for i in range(1, ranges)]
    marks = rows.agg(*[F.percentile_approx(F.col("keys")[c], steps or [0.5], 100 * ranges).alias(str(c))
                       for c in range(CURVES)]).first()
    bounds = [np.array(m or [], np.int64)[:len(steps)] for m in marks]

    @F.pandas_udf("array<int>")
    def ranged(keys_: pd.Series) -> pd.Series:
        both = np.stack(keys_.to_numpy()) if len(keys_) else np.zeros((0, CURVES), np.int64)
        return pd.Series(list(np.stack([np.searchsorted(b, both[:, c]) for c, b in enumerate(bounds)], 1).astype(np.int32)))

    placed = saved(rows.select("vec_id", "embedding", "query", ranged("keys").alias("ranges")), "ranges")
    queries = placed.where("query").select(F.col("vec_id").alias("query_id"), "embedding", "ranges")
    pilots = queries.orderBy(F.xxhash64("query_id")).limit(PILOTS).toPandas()
    exact = _ranked(placed.select("vec_id", "embedding").mapInPandas(
        lambda parts: (_top(pilots, p, k) for p in parts), "query_id long, vec_id long, score double"), k)
    away = (exact.join(placed.select("vec_id", F.col("ranges").alias("there")), "vec_id")
            .join(queries.select("query_id", "ranges"), "query_id")
            .select(F.zip_with("there", "ranges", lambda a, b: F.abs(a - b)).alias("away")).toPandas())
    curves, reach = search_width(np.array(away["away"].tolist(), int).reshape(-1, CURVES), ranges)
    log.info("%d of %d curves, %d of %d ranges on either side", curves, CURVES, reach, ranges)

    def on_curves(frame: DataFrame, first: Column, last: Column) -> DataFrame:
        return (frame.select("*", F.posexplode(F.slice("ranges", 1, curves)).alias("curve", "at")).drop("ranges")
                .withColumn("range", F.explode(F.sequence(first, last))).drop("at"))

    at = F.col("at")
    # Equal vectors share a range, however many they are; a long range is dealt into blocks that all its queries meet.
    blocks = F.broadcast(on_curves(placed.select("ranges"), at, at).groupBy("curve", "range").agg(
        F.ceil(F.count(F.lit(1)) / (2 * STRETCH)).cast("int").alias("blocks")))

    def in_blocks(frame: DataFrame, block: Column) -> GroupedData:
        rows = frame.join(blocks, ["curve", "range"]).withColumn("block", block).drop("blocks")
        # Both sides come from one table; new columns keep Spark from mixing them up.
        return rows.toDF(*rows.columns).groupBy("curve", "range", "block")

    asked = in_blocks(on_curves(queries, F.greatest(at - reach, F.lit(0)), F.least(at + reach, F.lit(ranges - 1))),
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    there = in_blocks(on_curves(placed.select("vec_id", "embedding", "ranges"), at, at),
                      F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    return asked.cogroup(there).applyInPandas(
        lambda q, r: _top(q, r, k), "query_id long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest others (largest cosine) of each vector that ``is_query`` names.

    Vectors are projected onto a few dimensions and ordered along ``CURVES``
    Hilbert curves, each with its own projection and shift. Marks cut each curve
    into ranges of about ``STRETCH`` vectors, at most ``RANGES`` of them. A query looks
    through its own range and as many on either side as ``PILOTS`` queries, answered
    exactly over all rows, need for ``REACH`` of their neighbours; what it finds on
    all curves is merged and ranked by the exact cosine. Where vectors have no
    structure, near ones lie far apart on every curve: the search then widens and
    uses fewer curves, so that no query meets more vectors than there are.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``. Vectors are compared with those of their own length only. Those
    without a direction, or without ``vec_id``, take no part; other columns are not used.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors.where(F.col("vec_id").isNotNull()).withColumn("query", is_query)
                  .select("vec_id", "embedding", "query"))
    size = F.size("embedding")
    sizes = sorted(r[0] for r in rows.where("query").select(size).distinct().collect())
    found = reduce(DataFrame.union, [_candidates(rows.where(size == n), k) for n in sizes or [0]])
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
