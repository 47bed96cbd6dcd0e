"""Per-row tide and gate descriptors added to the fact table once.

The only row-order dependency is the tidal change (depth minus the previous
row's depth). A fact table built with ``depth_before`` has it in each row; for
others it is computed within blocks of ``seq`` with a one-row halo so no
window spans a whole site. Site statistics (median, minimum and maximum
depth) are one row per site, saved and joined back by a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import bins
from tidewatch.functions.timefmt import epoch_seconds
from tidewatch.operators.combine import DEPTH_BEFORE, timeline
from tidewatch.operators.dims import join_per_key
from tidewatch.operators.quantiles import exact_quantiles
from tidewatch.operators.series import with_halo
from tidewatch.session import saved

# Rows per block for windows along ``seq``; the halo adds a few rows per block.
DEFAULT_BLOCK_ROWS = 1_000_000

ENRICH_COLUMNS = ("tidal_change_m_hr", "tidal_state", "mtr_class", "hinge_class",
                  "simple_gate_state", "specific_gate_combo", "tidal_phase", "phase_bin")


def with_tidal_change(fact: DataFrame, rows_per_block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``tidal_change_m_hr`` = 2 * (depth - previous row's depth).

    A column ``depth_before`` is used and dropped; without it the rows are shuffled.
    """
    if DEPTH_BEFORE in fact.columns:
        return (fact.withColumn("tidal_change_m_hr", F.lit(2.0) * (F.col("depth") - F.col(DEPTH_BEFORE)))
                .drop(DEPTH_BEFORE))
    ext = with_halo(fact, "seq", rows_per_block, before=1, after=0)
    w = Window.partitionBy("site_code", "_block").orderBy("seq")
    prev = F.lag("depth").over(w)
    prev_seq = F.lag("seq").over(w)
    change = F.when(prev_seq == F.col("seq") - 1,
                    F.lit(2.0) * (F.col("depth") - prev))
    return (ext.withColumn("tidal_change_m_hr", change)
            .filter("_core").drop("_core", "_block"))


def depth_stats(fact: DataFrame) -> DataFrame:
    """Per site: exact median, minimum and maximum of depth."""
    med = exact_quantiles(fact, ["site_code"], "depth", {"median_depth": 0.5}) \
        .select("site_code", "median_depth")
    mm = fact.groupBy("site_code").agg(F.min("depth").alias("min_depth"),
                                       F.max("depth").alias("max_depth"))
    return mm.join(med, "site_code", "left")


def enrich(fact: DataFrame, rows_per_block: int = DEFAULT_BLOCK_ROWS, stats: DataFrame | None = None) -> DataFrame:
    """Fact rows plus tidal change and state, gate classes and tidal phase.

    ``stats`` is the saved result of ``depth_stats``, if there is one already.
    """
    df = with_tidal_change(fact, rows_per_block)
    if stats is None:
        stats = saved(depth_stats(fact), "depth-stats")
    df = join_per_key(df, stats, ["site_code"], "left")
    mtr = bins.gate_class(bins.MTR_BINS, "right", plain=True)
    hinge = bins.gate_class(bins.HINGE_BINS, "right", plain=True)
    phase = bins.tidal_phase("depth", F.col("min_depth"), F.col("max_depth"))
    df = (df.withColumn("tidal_state", bins.tidal_state(
              "tidal_change_m_hr", "depth", F.col("median_depth")))
          .withColumn("mtr_class", mtr)
          .withColumn("hinge_class", hinge)
          .withColumn("simple_gate_state", bins.simple_gate_state("mtr_class", "hinge_class"))
          .withColumn("specific_gate_combo",
                      bins.specific_gate_combo("mtr_class", "hinge_class"))
          .withColumn("tidal_phase", phase)
          .withColumn("phase_bin", bins.phase_bin("tidal_phase")))
    return df.drop("median_depth", "min_depth", "max_depth")


def true_tidal_states(observations: DataFrame, readings: DataFrame, near_minutes: float = 15,
                      rows_per_block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Tidal rate in metres per hour and tidal state at each distinct time of a site.

    Depth is filled only within ``near_minutes`` of a reading. The rate divides by
    the time since the previous row, so photos between two readings don't make
    the tide look slack. Without a depth here or there, the state is unknown.
    """
    times = saved(timeline(observations, readings, measures=("depth",), limit_minutes=near_minutes)
                  .select("site_code", "place", "ts", "depth"), "depth-timeline")
    order = Window.partitionBy("site_code", "_block").orderBy("place")
    hours = (epoch_seconds("ts") - epoch_seconds(F.lag("ts").over(order))) / 3600
    rated = (with_halo(times, "place", rows_per_block, before=1, after=0)
             .withColumn("change_m_per_hour", F.round((F.col("depth") - F.lag("depth").over(order)) / hours, 6))
             .filter("_core"))
    median = saved(exact_quantiles(times, ["site_code"], "depth", {"median": 0.5}).select("site_code", "median"), "median-depth")
    return join_per_key(rated, median, ["site_code"], "left").select(
        "site_code", "ts", "depth", "change_m_per_hour",
        bins.tidal_state("change_m_per_hour", "depth", F.col("median")).alias("tidal_state"))
