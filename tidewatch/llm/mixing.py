"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import PARTS, saved, without, word_count

ADDED = ("size", "source_size", "target", "copies", "taken")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...],
                   share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, get ``weights`` in turn, over and
    over. Together they take ``share`` times all words, in proportion to their
    weights, but none more than ``most`` times its own; what a source cannot
    give is shared out again among the others.
    """
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left = min(share, most) * sum(sizes.values())
    target: dict[str | None, float] = {}
    open_ = list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit >= most * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        for s in full:
            target[s] = float(most * sizes[s])
            left -= target[s]
        open_ = [s for s in open_ if s not in target]
    return target


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """Say how often the mix takes each document, so that sources meet their targets.

    Every document of a source is expected ``target / source_size`` times. Its
    running sum over the source, plus one random offset per source, crosses a
    whole number once for each copy that the mix takes. Documents stand in
    order of length, so the words taken come as near the target as their number
    does; runs with the same seed agree.

    Returns the columns of ``docs`` (``doc_id``, ``text``, ``source`` are needed) and

    * ``size``: words of the text (0 for null or blank text),
    * ``source_size``, ``target``: words of the source, and words to take from it,
    * ``copies``, ``taken``: how often the document is taken, and its words times that.

    Null is a source like any other. Repeated rows are drawn one by one. Input
    columns named like an added one are replaced. The list of sources, one row
    for each, passes through the driver.
    """
    spark = docs.sparkSession
    bits = F.length(F.bin("size"))
    # Lengths in steps of under 2%: at most 64 for each doubling, however many documents.
    rows = (without(docs, ADDED).withColumn("size", word_count(F.col("text")))
            .withColumn("_band", bits * 128 + F.floor(
                F.col("size") / F.pow(F.lit(2.0), F.greatest(bits - 7, F.lit(0)))).cast("int"))
            .withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")))
    counts = saved(rows.groupBy("source", "_band", "_part")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "mix")
    sizes = {r["source"]: r["words"] for r in
             counts.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = source_targets(sizes, weights, share, most)
    plan = spark.createDataFrame(
        [(s, i, n, targets[s], targets[s] / n if n else 0.0, random.Random(f"{seed} {s}").random())
         for i, (s, n) in enumerate(sorted(sizes.items(), key=lambda x: (x[0] is None, x[0])))],
        "_source string, _no int, source_size long, target double, _rate double, _offset double")

    def placed(frame: DataFrame) -> DataFrame:
        return frame.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))

    def before(*keys: str):
        return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(
            Window.unboundedPreceding, -1)

    known = placed(counts).select("_no", "_band", "_part", "n")
    bands = known.groupBy("_no", "_band").agg(F.sum("n").alias("n")).select(
        "_no", "_band", F.coalesce(F.sum("n").over(before("_no", "_band")), F.lit(0)).alias("_below"))
    starts = known.select("_no", "_band", "_part", F.coalesce(
        F.sum("n").over(before("_no", "_band", "_part")), F.lit(0)).alias("_start"))
    starts = starts.join(bands, ["_no", "_band"]).withColumn(
        "_start", F.col("_start") + F.col("_below")).drop("_below")
    rank = F.row_number().over(Window.partitionBy("_no", "_band", "_part").orderBy("doc_id", "size"))
    upto = F.col("_offset") + F.col("_rate") * (F.col("_start") + F.col("_rank"))
    copies = F.least(F.floor(upto) - F.floor(upto - F.col("_rate")), F.ceil("_rate")).cast("long")
    return (placed(rows).withColumn("_rank", rank).join(starts, ["_no", "_band", "_part"])
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.lit(0)))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*without(docs, ADDED).columns, *ADDED))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns of ``docs``.

    Options are those of :func:`mix_sources`.
    """
    columns = docs.columns
    kept = docs.select(*[F.col(f"`{c}`").alias(c) for c in columns])
    hidden = [c for c in columns if c.lower() in ADDED]  # put aside while the plan is made
    for c in hidden:
        kept = kept.withColumnRenamed(c, f"_own_{c}")
    taken = mix_sources(kept, **options).where("copies > 0")
    taken = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*[F.col(f"`_own_{c}`" if c in hidden else f"`{c}`").alias(c) for c in columns])
