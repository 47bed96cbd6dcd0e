"""Species summaries, rankings and name-quality checks.

Detection rows are grouped by (site, species) with partial aggregation, so
even a species holding most rows is summed in parallel before the shuffle.
Rankings then run over those per-species aggregates (one row per site and
species), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import bins
from tidewatch.functions.text import is_blank
from tidewatch.operators import rates
from tidewatch.operators.dims import join_per_key
from tidewatch.session import saved


def detections(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("is_animal_detection"))


def species_summary(fact: DataFrame) -> DataFrame:
    """Per site and species: individuals (NULL count as 1) and detection rows."""
    return detections(fact).groupBy("site_code", "species").agg(
        F.sum(F.coalesce(F.col("count"), F.lit(1.0))).alias("total_count"),
        F.count(F.lit(1)).alias("detection_events"))


def species_detection_rates(fact: DataFrame) -> DataFrame:
    cams = fact.groupBy("site_code").agg(F.count_if(F.col("has_camera_data")).alias("_cam"))
    return species_summary(fact).join(cams, "site_code").select(
        "site_code", "species", "total_count", "detection_events",
        (F.lit(100.0) * F.col("detection_events") / F.col("_cam")).alias("detection_rate_pct"))


def species_richness(fact: DataFrame) -> DataFrame:
    per = detections(fact).select("site_code", "species").distinct()
    return per.groupBy("site_code").agg(
        F.sort_array(F.collect_list("species")).alias("species_list")).select(
        "site_code", F.size("species_list").cast("long").alias("n_species"), "species_list")


def _ranked(df: DataFrame, value: str, k: int | None) -> DataFrame:
    w = Window.partitionBy("site_code").orderBy(F.col(value).desc(), F.col("species"))
    out = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return out if k is None else out.filter(F.col("rank") <= k)


def top_species_by_count(fact: DataFrame, k: int = 15) -> DataFrame:
    return _ranked(species_summary(fact), "total_count", k).select(
        "site_code", "rank", "species", "total_count", "detection_events")


def species_events(fact: DataFrame) -> DataFrame:
    return detections(fact).groupBy("site_code", "species").agg(
        F.count(F.lit(1)).alias("events"))


def top_species_by_events(fact: DataFrame, k: int = 10) -> DataFrame:
    return _ranked(species_events(fact), "events", k).select(
        "site_code", "rank", "species", "events")


def species_share_with_others(fact: DataFrame, k: int = 8) -> DataFrame:
    ranked = _ranked(species_events(fact), "events", None)
    total = F.sum("events").over(Window.partitionBy("site_code"))
    ranked = ranked.withColumn("_total", total)
    top = ranked.filter(F.col("rank") <= k).select(
        "site_code", "species", "events", (F.col("events") / F.col("_total")).alias("share"))
    rest = (ranked.filter(F.col("rank") > k).groupBy("site_code")
            .agg(F.sum("events").alias("events"), F.first("_total").alias("_total"))
            .filter(F.col("events") > 0)
            .select("site_code", F.lit("Others").alias("species"),
                    F.col("events").cast("long").alias("events"),
                    (F.col("events") / F.col("_total")).alias("share")))
    return top.unionByName(rest)


def case_duplicate_species(fact: DataFrame, k: int = 20) -> DataFrame:
    """Pairs among the top-k species by count whose names differ only in case."""
    top = top_species_by_count(fact, k).select(
        "site_code", "species", "rank", F.lower("species").alias("_lc"))
    a = top.select("site_code", "_lc", F.col("species").alias("species_a"),
                   F.col("rank").alias("rank_a"))
    b = top.select("site_code", "_lc", F.col("species").alias("species_b"),
                   F.col("rank").alias("rank_b"))
    return (a.join(b, ["site_code", "_lc"])
            .filter((F.col("rank_a") < F.col("rank_b")) & (F.col("species_a") != F.col("species_b")))
            .select("site_code", "species_a", "species_b", "rank_a", "rank_b"))


def species_method_comparison(fact: DataFrame) -> DataFrame:
    rates_tbl = species_detection_rates(fact)
    return rates_tbl.select(
        "site_code", "species",
        F.col("total_count").alias("total_count_camera_activity"),
        F.col("detection_events").alias("detection_events_camera_activity"),
        F.col("total_count").alias("total_count_detection_efficiency"),
        F.col("detection_events").alias("detection_events_detection_efficiency"),
        F.col("detection_rate_pct").alias("detection_rate_pct_detection_efficiency"))


def species_condition_crosstab(fact: DataFrame, k: int = 8) -> DataFrame:
    """Detection events of the top-k species per MTR class and tide level."""
    top = top_species_by_events(fact, k).select("site_code", "species")
    wanted = join_per_key(fact.filter(F.col("is_animal_detection")), saved(top, "top-species"),
                          ["site_code", "species"], "left_semi")
    d = rates.with_tide_level(wanted, rates.tide_quartiles(fact))
    dims = F.array(
        F.struct(F.lit("gate").alias("dimension"),
                 bins.gate_class(bins.MTR_BINS, "right").alias("category")),
        F.struct(F.lit("tide").alias("dimension"), F.col("tide_level").alias("category")))
    return (d.select("site_code", "species", F.inline(dims))
            .filter(F.col("category").isNotNull())
            .groupBy("site_code", "species", "dimension", "category")
            .agg(F.count(F.lit(1)).alias("events")))


def multi_species_rows(obs: DataFrame) -> DataFrame:
    """Photo times with more than one observation row; the busiest marked."""
    per = (obs.groupBy("site_code", "ts").agg(F.count(F.lit(1)).alias("rows"))
           .filter(F.col("rows") > 1))
    best = per.groupBy("site_code").agg(
        F.min(F.struct((-F.col("rows")).alias("r"), F.col("ts").alias("t"))).alias("_b"))
    best = best.select("site_code", F.col("_b.t").alias("_bts"))
    return per.join(best, "site_code").select(
        "site_code", "ts", "rows", (F.col("ts") == F.col("_bts")).alias("busiest"))


def species_name_map(obs_rows: DataFrame) -> DataFrame:
    """Every raw spelling with its standard name, row and site counts.

    ``obs_rows`` are observation rows with the raw slot value in ``raw``;
    a blank slot kept because of its count appears as ''.
    """
    kept = obs_rows.filter(F.col("slot") > 0)
    raw = F.when(is_blank(F.col("raw")), F.lit("")).otherwise(F.col("raw"))
    return (kept.withColumn("raw_species", raw).groupBy("raw_species").agg(
        F.first("species").alias("species"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("site_code").alias("sites")))


def estuary_species_summary(fact: DataFrame, sites: DataFrame) -> DataFrame:
    dim = sites.select("site_code", "estuary")
    per_estuary = sites.groupBy("estuary").agg(F.count(F.lit(1)).alias("_n_sites"))
    d = join_per_key(detections(fact), dim, ["site_code"])
    agg = d.groupBy("estuary", "species").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce(F.col("count"), F.lit(1.0))).alias("individuals"),
        F.count_distinct("site_code").alias("sites"))
    return agg.join(per_estuary, "estuary").select(
        "estuary", "species", "events", "individuals", "sites",
        (F.col("sites") / F.col("_n_sites")).alias("site_share"))


def site_scorecard(fact: DataFrame, sites: DataFrame) -> DataFrame:
    overview = rates.method_overview(fact)
    rich = species_richness(fact).select("site_code", "n_species")
    top = top_species_by_events(fact, 1).select("site_code", F.col("species").alias("top_species"))
    base = sites.select("site_code", "site_name", "estuary")
    out = base.join(overview, "site_code", "left").join(rich, "site_code", "left") \
        .join(top, "site_code", "left")
    return out.select(
        "site_code", "site_name", "estuary",
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce("camera_rows", F.lit(0)).cast("long").alias("camera_rows"),
        F.coalesce("detection_rows", F.lit(0)).cast("long").alias("detection_rows"),
        "activity_pct", "detection_pct_of_camera",
        F.coalesce("n_species", F.lit(0)).cast("long").alias("n_species"), "top_species")
