"""Tidal state, phase and gate-state analyses over the enriched fact table.

Matrices (gate class x tidal state) are produced long, one row per cell,
from per-class conditional counts, so every tidal state is listed for every
class without a cross join. Peaks and rankings run over those small
aggregates. The smoothed depth and its extrema use ``seq`` blocks with
halos, so no window spans a whole site.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import bins
from tidewatch.operators.series import block_of, ordered_scan, with_halo
from tidewatch.session import saved, ship_package


def detection_by_tidal_state(enriched: DataFrame) -> DataFrame:
    return (enriched.filter((F.col("tidal_state") != bins.UNKNOWN_STATE)).groupBy("site_code", "tidal_state")
            .agg(F.count(F.lit(1)).alias("total_observations"),
                 F.count_if(F.col("is_animal_detection")).alias("detections"))
            .withColumn("detection_rate",
                        F.bround(F.col("detections") / F.col("total_observations"), 4)))


def detection_by_phase(enriched: DataFrame) -> DataFrame:
    # Rows without a bin go after they are counted: a filter before would work out the phase anew for every bin edge.
    return (enriched.groupBy("site_code", "phase_bin")
            .agg(F.count("phase_bin").alias("observations"), F.count_if(F.col("is_animal_detection")).alias("detections"))
            .filter("observations > 0")
            .withColumn("detection_rate", F.col("detections") / F.col("observations")))


def peak_phase(by_phase: DataFrame) -> DataFrame:
    has = by_phase.groupBy("site_code").agg(F.sum("detections").alias("_d")) \
        .filter(F.col("_d") > 0)
    w = Window.partitionBy("site_code").orderBy(F.col("detection_rate").desc(), "phase_bin")
    return (by_phase.join(has, "site_code", "left_semi")
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("site_code", "phase_bin", "detection_rate"))


def phase_polar_series(by_phase: DataFrame) -> DataFrame:
    w = Window.partitionBy("site_code").orderBy("phase_bin")
    angle = F.lit(360.0) * F.split("phase_bin", "-")[0].cast("double")
    pts = by_phase.select("site_code", "phase_bin", "detection_rate",
                          F.row_number().over(w).alias("point"), angle.alias("angle"))
    n = pts.groupBy("site_code").agg(F.max("point").alias("_n"))
    close = pts.filter(F.col("point") == 1).join(n, "site_code") \
        .withColumn("point", F.col("_n") + 1).drop("_n")
    return pts.unionByName(close).select(
        "site_code", F.col("point").cast("int"), "phase_bin", "angle", "detection_rate")


def _state_cells(df: DataFrame, keys: list[str], round_pct: int | None = None) -> DataFrame:
    """Four rows (one per tidal state) for each group of ``keys``."""
    aggs = []
    for i, s in enumerate(bins.TIDAL_STATES):
        aggs += [F.count_if(F.col("tidal_state") == s).alias(f"o{i}"),
                 F.count_if((F.col("tidal_state") == s) & F.col("is_animal_detection")).alias(f"d{i}")]
    per = df.groupBy(*keys).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(s).alias("tidal_state"),
                               F.col(f"o{i}").alias("observations"),
                               F.col(f"d{i}").alias("detections"))
                      for i, s in enumerate(bins.TIDAL_STATES)])
    out = per.select(*keys, F.inline(cells))
    pct = F.when(F.col("observations") > 0,
                 F.lit(100.0) * F.col("detections") / F.col("observations")).otherwise(F.lit(0.0))
    if round_pct is not None:
        pct = F.bround(pct, round_pct)
    return out.withColumn("detection_pct", pct)


def gate_tide_matrix(enriched: DataFrame) -> DataFrame:
    known = enriched.filter((F.col("tidal_state") != bins.UNKNOWN_STATE))
    arr = F.array(*[F.struct(F.lit(g).alias("gate"), bins.gate_class(s, "left").alias("category"))
                    for g, s in bins.GATE_BINS.items()])
    rows = (known.select("tidal_state", "is_animal_detection", "site_code", F.inline(arr))
            .filter(F.col("category").isNotNull()))
    return _state_cells(rows, ["site_code", "gate", "category"]).select(
        "site_code", "gate", "category", "tidal_state", "observations", "detections",
        "detection_pct")


def gate_combo_tide_matrix(enriched: DataFrame) -> DataFrame:
    known = enriched.filter((F.col("tidal_state") != bins.UNKNOWN_STATE))
    arr = F.array(F.struct(F.lit("simple").alias("grouping"),
                           F.col("simple_gate_state").alias("gate_state")),
                  F.struct(F.lit("specific").alias("grouping"),
                           F.col("specific_gate_combo").alias("gate_state")))
    rows = known.select("tidal_state", "is_animal_detection", "site_code", F.inline(arr))
    return _state_cells(rows, ["site_code", "grouping", "gate_state"], round_pct=2).select(
        "site_code", "grouping", "gate_state", "tidal_state", "observations", "detections",
        "detection_pct")


def peak_condition(gate_matrix: DataFrame, combo_matrix: DataFrame) -> DataFrame:
    """Highest cell of each matrix per site (if above 0), with fixed tie order."""
    ordinal = F.coalesce(*[F.when(F.col("category").isin(*s.labels),
                                  F.array_position(F.array(*[F.lit(x) for x in s.labels]),
                                                   F.col("category")))
                           for s in bins.GATE_BINS.values()])
    g = gate_matrix.select("site_code", F.col("gate").alias("matrix"), "category",
                           "tidal_state", "detection_pct", ordinal.alias("_o"))
    c = combo_matrix.select("site_code", F.col("grouping").alias("matrix"),
                            F.col("gate_state").alias("category"), "tidal_state",
                            "detection_pct", F.lit(None).cast("long").alias("_o"))
    cells = g.unionByName(c).filter(F.col("detection_pct") > 0)
    w = Window.partitionBy("site_code", "matrix").orderBy(
        F.col("detection_pct").desc(), F.col("_o").asc_nulls_last(), "category", "tidal_state")
    return (cells.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("site_code", "matrix", "category", "tidal_state", "detection_pct"))


def species_tide_preferences(enriched: DataFrame, k: int = 10) -> DataFrame:
    p = enriched.filter(F.col("is_animal_detection") & (F.col("tidal_state") != bins.UNKNOWN_STATE))
    per = _state_cells(p, ["site_code", "species"])
    totals = per.groupBy("site_code", "species").agg(F.sum("detections").alias("_total"))
    w = Window.partitionBy("site_code").orderBy(F.col("_total").desc(), "species")
    top = totals.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return per.join(top, ["site_code", "species"]).select(
        "site_code", "species", "tidal_state", F.col("detections").alias("events"),
        (F.lit(100.0) * F.col("detections") / F.col("_total")).alias("pct"))


# Gate groupings compared by the hypothesis table: column holding the state.
HYPOTHESIS_GROUPINGS = (("mtr", "_mtr_left"), ("hinge", "_hinge_left"),
                        ("simple", "simple_gate_state"), ("specific", "specific_gate_combo"))


def peak_hypotheses(enriched: DataFrame) -> DataFrame:
    """Per site and grouping: gate state and tidal state of the highest detection rate.

    Each grouping forms a matrix of detection rates, gate state by known tidal
    state; the peaks are the row and the column of its highest cell, ties going
    to the first name. When the specific-combination peak is 'Other', the (MTR
    class, hinge class) pair inside 'Other' with the highest rate at the peak
    tidal state is added as a drill-down; rows lacking a class stay out of it.
    """
    rate = (F.sum("_d") / F.sum("_n")).alias("rate")
    # A few hundred rows per site carry all that follows.
    counts = saved(
        enriched.filter(F.col("tidal_state") != bins.UNKNOWN_STATE)
        .withColumn("_mtr_left", bins.gate_class(bins.MTR_BINS, "left"))
        .withColumn("_hinge_left", bins.gate_class(bins.HINGE_BINS, "left"))
        .groupBy("site_code", "tidal_state", "mtr_class", "hinge_class", *[c for _, c in HYPOTHESIS_GROUPINGS])
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_animal_detection").alias("_d")), "gate-tide-counts")
    arr = F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(c).alias("gate_state"))
                    for g, c in HYPOTHESIS_GROUPINGS])
    keys = ["site_code", "grouping"]
    cells = (counts.select("site_code", "tidal_state", "_n", "_d", F.inline(arr))
             .filter(F.col("gate_state").isNotNull())
             .groupBy(*keys, "gate_state", "tidal_state").agg(rate))
    top = cells.withColumn("_top", F.max("rate").over(Window.partitionBy(*keys))).filter("rate = _top")
    peaks = top.groupBy(*keys).agg(F.min("gate_state").alias("peak_gate_state"),
                                   F.min("tidal_state").alias("peak_tidal_state"),
                                   F.first("rate").alias("peak_rate"))
    other = peaks.filter((F.col("grouping") == "specific") & (F.col("peak_gate_state") == "Other")).select(
        "site_code", F.col("peak_tidal_state").alias("tidal_state"))
    inside = (counts.filter(F.col("specific_gate_combo") == "Other").dropna(subset=["mtr_class", "hinge_class"])
              .join(other, ["site_code", "tidal_state"])
              .groupBy("site_code", "mtr_class", "hinge_class").agg(rate))
    order = Window.partitionBy("site_code").orderBy(F.col("rate").desc(), "mtr_class", "hinge_class")
    drill = (inside.withColumn("_r", F.row_number().over(order)).filter("_r = 1")
             .select("site_code", F.lit("specific").alias("grouping"),
                     F.col("mtr_class").alias("drill_mtr_class"),
                     F.col("hinge_class").alias("drill_hinge_class"), F.col("rate").alias("drill_rate")))
    return peaks.join(drill, keys, "left")


def activity_by_gate_combo(enriched: DataFrame) -> DataFrame:
    """How often cameras were active in each simple and each specific gate state."""
    arr = F.array(F.struct(F.lit("simple").alias("grouping"), F.col("simple_gate_state").alias("gate_state")),
                  F.struct(F.lit("specific").alias("grouping"), F.col("specific_gate_combo").alias("gate_state")))
    per = (enriched.select("site_code", "has_camera_data", F.inline(arr))
           .groupBy("site_code", "grouping", "gate_state")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if("has_camera_data").alias("camera_rows")))
    rate = F.col("camera_rows") / F.col("rows")
    return per.withColumn("activity_rate", rate).withColumn("activity_pct", F.lit(100.0) * rate)


def hourly_detection_profile(enriched: DataFrame) -> DataFrame:
    """Detection efficiency by hour of day and tidal state, to tell night effects from tide effects."""
    known = enriched.filter(F.col("has_camera_data") & (F.col("tidal_state") != bins.UNKNOWN_STATE))
    per = (known.groupBy("site_code", F.hour("ts").alias("hour"), "tidal_state")
           .agg(F.count(F.lit(1)).alias("observations"), F.count_if("is_animal_detection").alias("detections")))
    rate = F.col("detections") / F.col("observations")
    return per.withColumn("detection_rate", rate).withColumn("detection_pct", F.lit(100.0) * rate)


# ------------------------------------------------------ smoothing, extrema

SMOOTH_WINDOW = 25
PEAK_DISTANCE = 20


def smooth_depth(fact: DataFrame, window: int = SMOOTH_WINDOW,
                 rows_per_block: int = 1_000_000) -> DataFrame:
    """Centred ``window``-row mean of depth; NULL unless all rows have depth."""
    half = window // 2
    ext = with_halo(fact.select("site_code", "seq", "ts", "depth"), "seq",
                    rows_per_block, before=half, after=half)
    w = Window.partitionBy("site_code", "_block").orderBy("seq").rangeBetween(-half, half)
    sm = F.when(F.count("depth").over(w) == window, F.avg("depth").over(w))
    return (ext.withColumn("depth_smoothed", sm).filter("_core")
            .select("site_code", "seq", "ts", "depth_smoothed"))


def _greedy_keep(peaks: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Keep peaks highest first; each removes the others less than ``distance`` rows away."""
    peaks = peaks.sort_values("seq", ignore_index=True)
    seqs = peaks["seq"].to_numpy()
    first, last = np.searchsorted(seqs, seqs - distance, "right"), np.searchsorted(seqs, seqs + distance)
    open_, keep = np.ones(len(seqs), dtype=bool), np.zeros(len(seqs), dtype=bool)
    for i in np.argsort(-peaks["height"].to_numpy(), kind="stable"):
        if open_[i]:
            keep[i] = True
            open_[first[i]:last[i]] = False
    return peaks[keep]


def _turns(series: DataFrame, value: str, rows_per_block: int) -> DataFrame:
    """Highs and lows of ``value`` along ``seq``: runs with two lower or two higher neighbours.

    Runs of equal values may cross block edges, so run boundaries are found
    with an ordered scan (nearest change before and after each row). ``height``
    is the value, negative for lows, so that both kinds are peaks.
    """
    ext = with_halo(series, "seq", rows_per_block, before=1, after=1)
    w = Window.partitionBy("site_code", "_block").orderBy("seq")
    ext = (ext.withColumn("_prev", F.lag(value).over(w))
           .withColumn("_prev_seq", F.lag("seq").over(w))
           .withColumn("_next", F.lead(value).over(w))
           .withColumn("_next_seq", F.lead("seq").over(w))
           .filter("_core"))
    has_prev = F.col("_prev_seq") == F.col("seq") - 1
    has_next = F.col("_next_seq") == F.col("seq") + 1
    start = ~has_prev | (F.col("_prev") != F.col(value))
    end = ~has_next | (F.col("_next") != F.col(value))
    marked = ext.select(
        "site_code", "seq", "ts", F.col(value).alias("_v"), F.col("_block"),
        F.when(start, F.struct(F.col("seq").alias("s"),
                               F.when(has_prev, F.col("_prev")).alias("nb"))).alias("_start"),
        F.when(end, F.struct(F.col("seq").alias("s"),
                             F.when(has_next, F.col("_next")).alias("nb"))).alias("_end"))
    scanned = ordered_scan(marked, ["site_code"], "_block", ["seq"],
                           carries={"start": F.col("_start"), "end": F.col("_end")})
    a, b, v = scanned["prev_start"]["v"], scanned["next_end"]["v"], F.col("_v")
    kind = (F.when((a["nb"] < v) & (b["nb"] < v), "high")
            .when((a["nb"] > v) & (b["nb"] > v), "low"))
    return (scanned.filter(F.col("seq") == F.floor((a["s"] + b["s"]) / 2))
            .select("site_code", "seq", "ts", kind.alias("kind"),
                    F.when(kind == "high", v).otherwise(-v).alias("height"))
            .filter("kind is not null"))


def _suppress(peaks: DataFrame, distance: int, rows_per_block: int) -> DataFrame:
    """Greedy suppression of peaks closer than ``distance`` rows, per (site, kind).

    A peak above all others within ``distance`` stays, and those others go.
    Only peaks near no such winner are left to decide. They form short
    clusters, at least ``distance`` apart and so independent; the clusters that
    start in one block of rows are resolved in one grouped pandas call.
    """
    keys, near = ["site_code", "kind"], distance - 1
    order = F.struct(F.col("height"), (-F.col("seq")).alias("first"))
    w = Window.partitionBy(*keys, "_block").orderBy("seq")
    around = w.rangeBetween(-near, near)
    # Each of the three steps looks ``near`` rows further.
    marked = (with_halo(peaks, "seq", rows_per_block, before=3 * near, after=3 * near)
              .withColumn("wins", F.max(order).over(around) == order)
              .withColumn("open", ~F.max("wins").over(around))
              .withColumn("starts", F.coalesce(~F.max("open").over(w.rangeBetween(-near, -1)), F.lit(True)))
              .filter("_core and (wins or open)"))
    marked = saved(marked.select(*keys, "seq", "ts", "height", "wins", "starts"), "peaks")
    rest = ordered_scan(marked.filter("not wins").withColumn("_block", block_of("seq", rows_per_block)),
                        keys, "_block", ["seq"], carries={"start": F.when(F.col("starts"), F.col("seq"))})
    columns = [*keys, "seq", "ts", "height"]
    rest = rest.select(*columns, F.col("prev_start")["v"].alias("cluster"))
    kept = (rest.withColumn("_block", block_of("cluster", rows_per_block)).groupBy(*keys, "_block")
            .applyInPandas(lambda group: _greedy_keep(group[columns], distance), marked.select(*columns).schema))
    return marked.filter("wins").select(*columns).unionByName(kept)


def tide_extrema(fact: DataFrame, distance: int = PEAK_DISTANCE,
                 rows_per_block: int = 1_000_000) -> DataFrame:
    """High and low tides as separated peaks of the rounded smoothed depth."""
    ship_package(fact.sparkSession)
    depth = F.coalesce(F.round("depth_smoothed", 6), F.lit(0.0))
    smooth = smooth_depth(fact, rows_per_block=rows_per_block).select("site_code", "seq", "ts", depth.alias("depth"))
    # Saved, because the halo below reads a table several times.
    smooth = saved(smooth, "smooth-depth")
    turns = saved(_turns(smooth, "depth", rows_per_block), "turns")
    sign = F.when(F.col("kind") == "high", F.lit(1.0)).otherwise(F.lit(-1.0))
    return _suppress(turns, distance, rows_per_block).select(
        "site_code", "kind", "seq", "ts", (F.col("height") * sign).alias("depth_smoothed"))
