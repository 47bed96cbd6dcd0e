"""Periods in which a site's logger gave no readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefmt import epoch_seconds
from tidewatch.operators.dims import join_per_key
from tidewatch.session import saved


def logger_gaps(sites: DataFrame, readings: DataFrame, photos: DataFrame) -> DataFrame:
    """Gaps between readings longer than the logger's interval, within each deployment.

    The deployment's start and end count like readings. Readings within one
    interval leave no gap, so each interval is first reduced to its first and
    last one; what is then put in order is bounded by the deployment's length.
    ``photos`` (``site_code``, ``obs_id``, ``ts``; one row each) are counted where they
    lie strictly inside a gap. Both sides meet per day, so that a long gap or
    a busy site is shared by many tasks.
    """
    dim = saved(sites.select("site_code", (F.col("logger_interval_min") * 60).alias("interval"),
                             F.col("deployed_from").cast("timestamp_ntz").alias("since"),
                             F.col("deployed_to").cast("timestamp_ntz").alias("until"))
                .filter("until is null or until >= since"), "deployments")
    inside = (join_per_key(readings.select("site_code", "ts"), dim, ["site_code"])
              .filter("ts >= since and (until is null or ts <= until)").select("site_code", "interval", "ts"))
    ends = dim.select("site_code", "interval", F.explode(F.array("since", "until")).alias("ts")).filter("ts is not null")
    slots = (inside.unionByName(ends)
             .groupBy("site_code", "interval", F.floor(epoch_seconds("ts") / F.col("interval")).alias("_slot"))
             .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("_last")))
    seconds = epoch_seconds("gap_end") - epoch_seconds("gap_start")
    gaps = saved(slots.withColumn("gap_start", F.lag("_last").over(Window.partitionBy("site_code").orderBy("_slot")))
                 .withColumn("_seconds", seconds).filter("_seconds > interval")
                 .select("site_code", "gap_start", "gap_end", (F.col("_seconds") / 60).alias("minutes")), "logger-gaps")
    days = gaps.select("site_code", "gap_start", "gap_end",
                       F.explode(F.sequence(F.to_date("gap_start"), F.to_date("gap_end"))).alias("day"))
    taken = (join_per_key(photos.select("site_code", "ts", F.to_date("ts").alias("day")), days, ["site_code", "day"])
             .filter("ts > gap_start and ts < gap_end")
             .groupBy("site_code", "gap_start").agg(F.count(F.lit(1)).alias("photos")))
    return gaps.join(taken, ["site_code", "gap_start"], "left").na.fill(0, ["photos"])
