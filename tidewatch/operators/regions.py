"""Sites compared with their surroundings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.visits import detections

EARTH_KM = 6371.0088


def detection_hot_spots(sites: DataFrame, observations: DataFrame, within_km: float = 50) -> DataFrame:
    """How far detection around each site departs from that of all sites (Getis-Ord statistic).

    Sites are put into cubes of space as wide as ``within_km`` cuts through the
    earth, so that neighbours lie in the same or an adjoining cube, also across
    the 180° meridian and the poles. Sites without photos or a valid place are absent.
    ``z_score`` is null if all sites are neighbours or all have the same rate.
    """
    rows = observations.groupBy("site_code").agg(F.count(F.lit(1)).alias("rows"))
    animals = detections(observations).groupBy("site_code").agg(F.count(F.lit(1)).alias("events"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    width = 2 * math.sin(min(within_km / EARTH_KM, math.pi) / 2)
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    placed = (sites.filter("latitude between -90 and 90 and longitude between -180 and 180")
              .join(rows, "site_code").join(animals, "site_code", "left")
              .select("site_code", (100.0 * F.coalesce("events", F.lit(0)) / F.col("rows")).alias("detection_pct"),
                      lat.alias("lat"), lon.alias("lon"),
                      *[F.floor(x / width).alias(c) for x, c in zip(axes, "xyz")]))
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = placed.select(F.col("detection_pct").alias("near_pct"), F.col("lat").alias("near_lat"),
                           F.col("lon").alias("near_lon"), "x", "y", "z")
    for c in "xyz":
        around = around.withColumn("_step", F.explode(steps)).withColumn(c, F.col(c) + F.col("_step")).drop("_step")
    bow = (F.pow(F.sin((F.col("lat") - F.col("near_lat")) / 2), 2)
           + F.cos("lat") * F.cos("near_lat") * F.pow(F.sin((F.col("lon") - F.col("near_lon")) / 2), 2))
    km = 2 * EARTH_KM * F.asin(F.sqrt(F.least(bow, F.lit(1.0))))
    near = (placed.join(around, ["x", "y", "z"]).filter(km <= within_km).groupBy("site_code", "detection_pct")
            .agg(F.count(F.lit(1)).alias("w"), F.avg("near_pct").alias("neighbourhood_pct")))
    overall = placed.agg(F.count(F.lit(1)).alias("n"), F.avg("detection_pct").alias("m"),
                         F.stddev_pop("detection_pct").alias("s"),
                         (F.min("detection_pct") < F.max("detection_pct")).alias("differ"))
    n, w = F.col("n"), F.col("w")
    z = w * (F.col("neighbourhood_pct") - F.col("m")) / (F.col("s") * F.sqrt((n * w - w * w) / (n - 1)))
    # One row of totals joins every site.
    return near.join(F.broadcast(overall)).select(
        "site_code", "detection_pct", (w - 1).alias("neighbours"), "neighbourhood_pct",
        F.when(F.col("differ") & (w < n), z).alias("z_score"))
