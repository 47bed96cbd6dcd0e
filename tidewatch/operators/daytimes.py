"""Times of day at which species are active."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.dims import bounded_broadcast
from tidewatch.session import saved

# Width of the curve around each visit: it is proportional to exp(SHARPNESS * cos(angle)).
SHARPNESS = 10

# Points of the day at which two curves are compared.
MINUTES = 1440

# Largest number of species whose curves (12 KB each) are sent to every executor.
SPECIES_LIMIT = 5_000


def _waves() -> np.ndarray:
    """Size of each wave in the curve around a visit, relative to its mean, until they vanish."""
    angles = np.arange(1024) * 2 * np.pi / 1024
    sizes = np.fft.rfft(np.exp(SHARPNESS * np.cos(angles))).real
    return (sizes / sizes[0])[:np.argmax(sizes < 1e-13 * sizes[0])]


def activity_curves(visits: DataFrame) -> DataFrame:
    """Per species, the number of visits and its activity in each minute of the day, with mean 1.

    The curve of many visits is a sum of waves around the day. Each wave needs only
    the visits' mean cosine and sine, so one aggregate holds a species of any size.
    """
    sizes = _waves()
    angle = (F.hour("started_at") * 3600 + F.minute("started_at") * 60
             + F.extract(F.lit("SECOND"), "started_at").cast("double")) * (2 * math.pi / 86400)
    means = [F.avg(f(F.col("_angle") * k)) for k in range(1, len(sizes)) for f in (F.cos, F.sin)]
    places = np.outer(np.arange(1, len(sizes)), np.arange(MINUTES) * 2 * np.pi / MINUTES)
    waves = np.stack([np.cos(places), np.sin(places)], axis=1) * 2 * sizes[1:, None, None]
    waves = waves.reshape(-1, MINUTES)

    @F.pandas_udf("array<double>")
    def curve(means: pd.Series) -> pd.Series:
        return pd.Series([np.maximum(1 + m @ waves, 0) for m in means], dtype=object)

    return (visits.withColumn("_angle", angle).groupBy("species")
            .agg(F.count(F.lit(1)).alias("visits"), F.array(*means).alias("_means"))
            .select("species", "visits", curve("_means").alias("activity")))


def species_activity_overlap(visits: DataFrame) -> DataFrame:
    """For every two species, the area that their activity over the day has in common, from 0 to 1."""
    curves = saved(activity_curves(visits), "activity-curves")
    first, second = (curves.select(F.col("species").alias(f"species_{s}"), F.col("visits").alias(f"visits_{s}"),
                                   F.col("activity").alias(f"_{s}")) for s in "ab")
    parts = int(curves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = F.aggregate(F.zip_with("_a", "_b", lambda a, b: F.least(a, b)), F.lit(0.0), lambda total, x: total + x) / MINUTES
    # The result itself lists every pair.
    return (first.repartition(parts, "species_a")
            .join(bounded_broadcast(second, SPECIES_LIMIT), F.col("species_a") < F.col("species_b"))
            .select("species_a", "species_b", "visits_a", "visits_b", common.alias("overlap")))
