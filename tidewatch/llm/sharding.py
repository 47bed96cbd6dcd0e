"""Shards of near equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import numbered, saved, without

ADDED = ("size", "text_crc32", "shard", "slot")


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item: items in falling size enter the fullest bin that still has room.

    ``sizes`` must be falling and none above ``capacity``. The open bins stand
    ordered by the room left, so each step is one binary search.
    """
    room: list[tuple[int, int]] = []
    bins, opened = [], 0
    for size in sizes:
        at = bisect_left(room, (size, -1))
        if at == len(room):
            left, place = capacity, opened
            opened += 1
        else:
            left, place = room.pop(at)
        insort(room, (left - size, place))
        bins.append(place)
    return bins


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Bins 0 to ``bins - 1`` for items of falling size, at the smallest capacity that suffices.

    An item above the even share of what is left gets a bin of its own.
    """
    alone, left = 0, sum(sizes)
    while alone < min(bins - 1, len(sizes)) and sizes[alone] * (bins - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, free = sizes[alone:], bins - alone
    if not rest:
        return list(range(alone))
    low, high = max(rest[0], -(-left // free)), rest[0] + -(-left // free)
    while low < high:
        middle = (low + high) // 2
        if max(best_fit(rest, middle)) < free:
            high = middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + b for b in best_fit(rest, low))]


def assign_shards(docs: DataFrame, shards: int = 24, fineness: int = 200) -> DataFrame:
    """Deal documents into ``shards`` shards of near equal bytes; equal texts stay together.

    Groups of equal texts are packed best-fit-decreasing. Groups above
    ``1 / (shards * fineness)`` of all bytes are packed one by one; there are at
    most ``shards * fineness`` of those. Smaller ones travel in as many bundles,
    dealt by a hash of the text, so what the driver packs never grows with the
    documents.

    Returns the columns of ``docs`` (``doc_id``, ``text`` are needed) and

    * ``size``: UTF-8 bytes of the text plus 8 (8 for null text),
    * ``text_crc32``: unsigned CRC-32 of those bytes (0 for null text),
    * ``shard``, ``slot``: the shard, and the place in it from 0 without gaps.

    Null and empty text count as equal. Input columns named like an added one
    are replaced. A group larger than an even share fills a shard of its own.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (without(docs, ADDED)
            .withColumn("size", (F.octet_length(text) + 8).cast("long"))
            .withColumn("text_crc32", F.crc32(F.encode(text, "UTF-8")))
            .withColumn("_a", F.xxhash64(text)).withColumn("_b", F.xxhash64(F.lit(shards), text)))
    bundle = F.pmod("_b", F.lit(shards * fineness)).cast("int")
    groups = saved(rows.groupBy("_a", "_b").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") * (shards * fineness) > total)
    singles = [(r["size"], r["_a"], r["_b"], None) for r in large.collect()]
    bundles = [(r["size"], None, None, r["bundle"]) for r in
               groups.where(F.col("size") * (shards * fineness) <= total)
               .groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()]
    items = sorted(singles + bundles, key=lambda x: (-x[0], x[1] or 0, x[2] or 0, x[3] or 0))
    packed = [(*i[1:], s) for i, s in zip(items, even_bins([i[0] for i in items], shards), strict=True)]
    one = spark.createDataFrame([(a, b, s) for a, b, u, s in packed if u is None],
                                "_a long, _b long, _one int")
    many = spark.createDataFrame([(u, s) for _, _, u, s in packed if u is not None],
                                 "_bundle int, _many int")
    dealt = (rows.join(F.broadcast(one), ["_a", "_b"], "left").withColumn("_bundle", bundle)
             .join(F.broadcast(many), "_bundle", "left")
             .withColumn("shard", F.coalesce("_one", "_many"))
             .drop("_a", "_b", "_bundle", "_one", "_many"))
    columns = [*without(docs, ADDED).columns, *ADDED]
    return numbered(dealt, ["shard"], ["doc_id", "text_crc32"], "slot").select(*columns)
