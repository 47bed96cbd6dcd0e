"""Exact and approximate per-key quantiles without one task per key.

Spark's exact ``percentile`` buffers every value of a group in one task,
which fails for a site holding a large share of all rows. The exact method
here narrows each target to a thin band of values first:

1. One aggregate per key gives the exact count and ``percentile_approx``
   values a few rank-errors below and above each target probability.
2. A second pass counts, per key, the values below each band exactly and
   keeps only the values inside the band (about 8 / accuracy of them).
3. Inside the band, equal values are counted before anything is ordered.
   Running totals over the distinct values of a (key, target) - a small
   partition - give the two order statistics around position (n - 1) * p,
   interpolated linearly like the usual default.

The per-key tables between the passes are saved and joined by a checked
broadcast, so the values themselves are never hashed by key.

If the sketch ever misses a target the band widens to the key's whole range
for that key and target only, so the answer stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.dims import join_per_key
from tidewatch.session import saved

SKETCH_ACCURACY = 10_000
# Sketch accuracy used to locate the exact band: about 8 / accuracy of a
# key's values (0.008%) are ranked in one window partition.
BAND_ACCURACY = 100_000
# Tasks that sketch the values of one key, however many tasks read them.
SKETCHES_PER_KEY = 16


def _gathered(vals: DataFrame, keys: list[str]) -> DataFrame:
    """Values dealt out so that each key lies in few tasks, for sketches.

    Merging two sketches takes as long as the larger one. With one from every task that
    reads the rows, the time would grow with the number of keys times that of tasks.
    """
    part = F.spark_partition_id() % SKETCHES_PER_KEY
    return vals.withColumn("_part", part).repartition(*keys, "_part").drop("_part")


def exact_quantiles(df: DataFrame, keys: list[str], col: str, probs: dict[str, float],
                    accuracy: int = BAND_ACCURACY) -> DataFrame:
    """Per key: ``n`` (non-NULL count) and one column per ``probs`` entry.

    Linear interpolation between the order statistics at zero-based position
    (n - 1) * p. Keys with no non-NULL value are absent.
    """
    margin = 4.0 / accuracy
    names = list(probs)
    vals = df.select(*keys, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    band_probs = []
    for name in names:
        p = probs[name]
        band_probs += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = _gathered(vals, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", band_probs, accuracy).alias("_band"))
    targets = []
    for i, name in enumerate(names):
        p = probs[name]
        pos = (F.col("n") - 1) * F.lit(p)
        k = F.floor(pos).cast("long")
        targets.append(F.struct(
            F.lit(name).alias("q"), k.alias("k"), (pos - k).alias("frac"),
            F.col("_band")[2 * i].alias("lo"), F.col("_band")[2 * i + 1].alias("hi")))
    t = saved(stats.select(*keys, "n", "_min", "_max", F.explode(F.array(*targets)).alias("t"))
              .select(*keys, "n", "_min", "_max", "t.*"), "quantile-bands")
    # Exact count below each band; verify the band holds ranks k and k+1.
    joined = join_per_key(vals, t.select(*keys, "q", "lo", "hi"), keys)
    counts = joined.groupBy(*keys, "q").agg(
        F.count_if(F.col("_v") < F.col("lo")).alias("below"),
        F.count_if((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))).alias("inside"))
    t = t.join(counts, keys + ["q"])
    ok = (F.col("below") <= F.col("k")) & (F.col("below") + F.col("inside") >= F.col("k") + 2) \
        | ((F.col("below") <= F.col("k")) & (F.col("below") + F.col("inside") == F.col("n")))
    t = t.select(*keys, "n", "q", "k", "frac",
                 F.when(ok, F.col("lo")).otherwise(F.col("_min")).alias("lo"),
                 F.when(ok, F.col("hi")).otherwise(F.col("_max")).alias("hi"),
                 F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("below"))
    t = saved(t, "quantile-ranks")
    band = join_per_key(vals, t.select(*keys, "q", "lo", "hi", "below", "k"), keys) \
        .filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))) \
        .groupBy(*keys, "q", "below", "k", "_v").agg(F.count(F.lit(1)).alias("_same"))
    w = Window.partitionBy(*keys, "q").orderBy("_v")
    # Value _v takes the ranks from _end - _same to _end - 1; those of k and k + 1 are wanted.
    pairs = (band.withColumn("_end", F.sum("_same").over(w) + F.col("below"))
             .filter((F.col("_end") > F.col("k")) & (F.col("_end") - F.col("_same") <= F.col("k") + 1))
             .groupBy(*keys, "q").agg(F.min("_v").alias("a"), F.max("_v").alias("b")))
    res = t.select(*keys, "n", "q", "frac").join(pairs, keys + ["q"])
    a, b, f = F.col("a"), F.col("b"), F.col("frac")
    # Same arithmetic as the common linear method (stable near both ends).
    value = F.when(a == b, a).when(f >= 0.5, b - (b - a) * (F.lit(1.0) - f)) \
        .otherwise(a + (b - a) * f)
    out = res.select(*keys, "n", "q", value.alias("value"))
    return out.groupBy(*keys, "n").pivot("q", names).agg(F.first("value"))


def approx_quantiles(df: DataFrame, keys: list[str], col: str, probs: dict[str, float],
                     accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per key: exact ``n`` and sketch quantiles with rank error <= n / accuracy."""
    names = list(probs)
    agg = _gathered(df.select(*keys, col).filter(F.col(col).isNotNull()), keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, [probs[n] for n in names], accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
