"""Suggestions for species names that the alias list doesn't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import strip_ws
from tidewatch.operators.dims import bounded_broadcast

# A suggestion may differ in one character for every so many of the typed name.
CHARACTERS_PER_EDIT = 4


def _pieces(name: Column, edits: Column) -> Column:
    """``edits + 1`` consecutive pieces of a name, as even as possible."""
    def cut(i: Column) -> Column:
        return F.floor(i * F.length(name) / (edits + 1)).cast("int")
    return F.transform(F.sequence(F.lit(0), edits), lambda i: F.substring(name, cut(i) + 1, cut(i + 1) - cut(i)))


def _stretches(name: Column, edits: Column) -> Column:
    """All stretches of a typed name that may be a piece of a candidate."""
    n = F.length(name)
    shortest = F.greatest(F.floor((n - edits) / (edits + 1)), F.lit(1)).cast("int")
    longest = F.least(F.ceil((n + edits) / (edits + 1)), n).cast("int")
    return F.array_distinct(F.flatten(F.transform(F.sequence(shortest, longest), lambda size: F.transform(
        F.sequence(F.lit(1), n - size + 1), lambda start: F.substring(name, start, size)))))


def species_name_suggestions(name_map: DataFrame, aliases: DataFrame) -> DataFrame:
    """The most likely species for every typed name that is no alias.

    ``name_map`` has ``raw_species`` and ``rows``. Names are compared in lower case,
    without outer white space. The suggestion is the canonical name whose alias,
    or whose own name, takes the fewest single-character edits, at most one for
    every four characters typed; else it is null.

    If ``n`` edits turn one name into another, one of any ``n + 1`` pieces of the
    latter survives whole. So candidates are found by their pieces, and only
    those that share one with the typed name are measured.
    """
    typed = (name_map.groupBy(F.lower(strip_ws("raw_species")).alias("typed_name")).agg(F.sum("rows").alias("rows"))
             .filter("typed_name != ''").join(bounded_broadcast(aliases.select(F.col("alias").alias("typed_name"))),
                                              "typed_name", "left_anti"))
    names = aliases.select(F.explode(F.array("alias", F.lower("canonical"))).alias("candidate"), "canonical").distinct()
    size = F.length("candidate")
    # Numbers of edits that typed names of a suitable length allow.
    allowed = F.sequence(F.greatest(F.ceil((size - CHARACTERS_PER_EDIT + 1) / (CHARACTERS_PER_EDIT + 1)), F.lit(0)).cast("int"),
                         F.floor(size / (CHARACTERS_PER_EDIT - 1)).cast("int"))
    index = (names.filter(size > 0).withColumn("edits", F.explode(allowed))
             .select("edits", "candidate", "canonical", F.explode(_pieces(F.col("candidate"), F.col("edits"))).alias("piece"))
             .distinct())
    edits = F.floor(F.length("typed_name") / CHARACTERS_PER_EDIT).cast("int")
    probes = typed.select("typed_name", edits.alias("edits")).select(
        "typed_name", "edits", F.explode(_stretches(F.col("typed_name"), F.col("edits"))).alias("piece"))
    near = (probes.join(bounded_broadcast(index), ["edits", "piece"])
            .select("typed_name", "edits", "candidate", "canonical").distinct()
            .withColumn("distance", F.levenshtein("typed_name", "candidate")).filter("distance <= edits"))
    best = near.groupBy("typed_name").agg(F.min(F.struct("distance", "candidate", "canonical")).alias("best"))
    return typed.join(best, "typed_name", "left").select(
        "typed_name", F.col("best.canonical").alias("suggestion"), "best.distance", "rows")
