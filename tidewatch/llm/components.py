"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has two columns of numbers, one link per row, in any direction.
    Each round first hands every node's larger neighbours to its smallest one,
    then its smaller neighbours, until each component is a star. Rounds grow with
    the logarithm of the nodes; no node's links are ever gathered in one place.
    """
    one, two = links.columns
    links = links.where(F.col(one) != F.col(two)).select(
        F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).distinct()
    links, before = saved(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).groupBy("node").agg(F.min("component").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        rest = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(rest.union(least).distinct(), "links")
