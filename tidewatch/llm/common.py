"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import new_run_dir

# A word is a longest stretch without blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"

# Parts into which each group is dealt while its rows are numbered.
PARTS = 256


def saved(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared working folder and read them back.

    This cuts the lineage: if an executor is lost, later steps read the
    files again instead of repeating what led to them.
    """
    path = f"{new_run_dir(rows.sparkSession, label)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without(rows: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``rows`` without columns that a result is about to define."""
    taken = {n.lower() for n in names}
    return rows.drop(*[c for c in rows.columns if c.lower() in taken])


def numbered(rows: DataFrame, groups: list[str], ties: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A group may hold most of the table, so no task ever orders a whole one:
    a hash of ``ties`` deals it into parts, the parts are counted, and each
    row's number is its rank in its part plus the sizes of the parts before.
    The same rows always get the same numbers. ``groups`` must not be null.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*ties), F.lit(PARTS)).cast("int"))
    keys = [*groups, "_part"]
    before = (Window.partitionBy(*groups).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*ties))
    return (dealt.withColumn("_rank", rank).join(starts, keys)
            .withColumn(name, F.col("_start") + F.col("_rank") - 1)
            .drop("_part", "_rank", "_start"))
