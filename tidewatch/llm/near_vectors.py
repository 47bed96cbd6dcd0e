"""Groups of near-duplicate embeddings by cross-polytope hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import saved, without
from tidewatch.llm.components import components
from tidewatch.llm.vectors import by_length, directions, usable
from tidewatch.session import ship_package

ADDED = ("n_links", "component_id", "kept")

# Hash tables, and rows that a task compares with each other at once.
TABLES, BLOCK = 10, 1000


def rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate rows pseudo-randomly: for each row of ``signs``, flip signs, then a Hadamard transform."""
    size = signs.shape[1]
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for flip in signs:
        x, half = x * flip, 1
        while half < size:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
        x = x / np.sqrt(size)
    return x


def polytope_codes(x: np.ndarray) -> np.ndarray:
    """Three buckets per table for each row: its own, and the likeliest others.

    A bucket is a pair of nearest corners of two rotated cross-polytopes; a
    corner is the largest coordinate and its sign. The other two buckets take the
    second-nearest corner of one polytope.
    """
    size = 1 << (x.shape[1] - 1).bit_length()
    rng, codes = np.random.default_rng(11), []
    for table in range(TABLES):
        corners = []
        for _ in range(2):
            y = rotated(x, rng.choice([-1.0, 1.0], (3, size)))
            top = np.argpartition(-np.abs(y), min(1, size - 1), 1)[:, :2] if size > 1 else np.zeros((len(y), 2), int)
            by = np.take_along_axis(np.abs(y), top, 1)
            top = np.where((by[:, :1] >= by[:, 1:]), top, top[:, ::-1])
            corners.append(2 * top + (np.take_along_axis(y, top, 1) > 0))
        a, b = corners
        for i, j in ((0, 0), (1, 0), (0, 1)):
            codes.append((table * 2 * size + a[:, i]) * 2 * size + b[:, j])
    return np.stack(codes, 1)


def _linked(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the rows of a task: their number for each row, and one path to the smallest.

    Rows of side 0 and 1 come from two blocks and are compared across only;
    side 2 stands for rows compared among themselves. A pair that shares several
    buckets counts in the smallest one.
    """
    group = group.sort_values(["bucket", "side"], ignore_index=True)
    x, side, bucket = directions(group["embedding"]), group["side"].to_numpy(), group["bucket"].to_numpy()
    codes = np.stack(group["codes"].to_numpy())
    weight, name = group["copies"].to_numpy(), group["name"].to_numpy()
    count, label = np.zeros(len(x), np.int64), name.copy()
    pairs = []
    for at in range(0, len(x), 200):
        close = (x[at:at + 200] @ x.T >= least) & (bucket[at:at + 200, None] == bucket)
        i, j = np.nonzero(close)
        i += at
        across = (i < j) & ((side[i] == 2) | (side[i] != side[j]))
        i, j = i[across], j[across]
        for k in range(0, len(i), 20_000):
            a, b = i[k:k + 20_000], j[k:k + 20_000]
            same = codes[a][:, :, None] == codes[b][:, None, :]
            first = np.where(same, codes[a][:, :, None], np.iinfo(np.int64).max).min((1, 2))
            new = first == group["code"].to_numpy()[a]
            pairs.append((a[new], b[new]))
    a, b = (np.concatenate(p) if p else np.zeros(0, int) for p in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
    np.add.at(count, a, weight[b])
    np.add.at(count, b, weight[a])
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        if (label == before).all():
            break
    some = count > 0
    return pd.DataFrame({"name": name[some], "links": count[some], "least": label[some]})


def near_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Link vectors of one label and length whose cosine is at least ``similarity``, and group them.

    Equal vectors of one label count as one with copies. The others meet in the
    buckets of ``TABLES`` cross-polytope hashes after fast Hadamard rotations, each
    in its own and in the likeliest neighbouring ones, and are compared exactly
    there. Small buckets share tasks; a large one is split into blocks whose pairs
    are compared in tasks of their own. No list of pairs is ever written.

    Returns the columns of ``vectors`` (``vec_id``, ``embedding``, ``label`` are needed)
    and ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable) and ``kept`` (whether that is the vector's own). Null labels
    and vectors without a direction link with nothing. Input columns named like an
    added one are replaced.
    """
    ship_package(vectors.sparkSession)
    rows = without(vectors, ADDED).withColumn("_name", F.when(
        F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
    sets = (usable(rows.where("label is not null").select("vec_id", "embedding", "label", "_name"))
            .groupBy(F.col("_name").alias("name")).agg(
                F.first("embedding").alias("embedding"), F.first("label").alias("label"),
                F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first")))
    sets = saved(sets, "vectors")

    @F.pandas_udf("array<long>")
    def hashed(embedding: pd.Series) -> pd.Series:
        return by_length(embedding, polytope_codes)

    coded = saved(sets.withColumn("codes", hashed("embedding")), "codes")
    met = (coded.select("name", "label", F.size("embedding").alias("size"), F.explode(F.array_distinct("codes")).alias("code"))
           .withColumn("bucket", F.xxhash64("label", "size", "code")).drop("label"))
    sizes = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    total = max(1, (sizes.agg(F.sum("n")).first()[0] or 0) // BLOCK)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    met = met.join(sizes.withColumn("blocks", blocks), "bucket").withColumn("own", own)
    # Block i of a large bucket is compared with itself and every other block.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    task = F.when(F.col("blocks") == 1, F.pmod("bucket", F.lit(total))).otherwise(F.col("bucket"))
    met = (met.withColumn("other", other).withColumn("task", task)
           .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
           .withColumn("side", F.when(F.col("i") == F.col("j"), 2).otherwise((F.col("own") == F.col("j")).cast("int"))))
    found = saved(met.select("name", "size", "code", "bucket", "task", "i", "j", "side")
                  .join(coded.select("name", "embedding", "codes", "copies"), "name")
                  .groupBy("size", "task", "i", "j").applyInPandas(lambda g: _linked(g, similarity), "name long, links long, least long"),
                  "vector-links")
    group = components(found.select("name", "least")).withColumnRenamed("node", "name")
    known = (sets.select("name", "copies", "first").join(
        found.groupBy("name").agg(F.sum("links").alias("links")), "name", "left").join(group, "name", "left")
        .withColumn("component", F.coalesce("component", "name")))
    least = known.groupBy("component").agg(F.min("first").alias("_first"))
    known = known.join(least, "component").select(
        F.col("name").alias("_name"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"), "_first")
    return rows.join(known, "_name", "left").select(
        *without(vectors, ADDED).columns, F.coalesce("_links", F.lit(0)).alias("n_links"),
        F.coalesce("_first", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("_first", "vec_id"), F.lit(True)).alias("kept"))
