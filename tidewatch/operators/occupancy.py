"""Occupancy models: species use more sites than those that photographed them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import ship_package

WEEK_DAYS = range(1, 8)

# Range searched for the daily detection rate, -ln(1 - chance per day); the upper end is certain detection.
RATES = 1e-12, 40.0


def _best_occupancy(rate: np.ndarray, seen: int, days: np.ndarray, sites: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best occupancy at each detection rate, and the log-likelihood of being occupied or not.

    ``seen`` sites had detections; of those without any, ``sites`` had ``days`` survey days.
    The likelihood has one peak in occupancy, so halving the interval finds it.
    """
    noticed = -np.expm1(-rate[:, None] * days)
    low, high = np.zeros(len(rate)), np.ones(len(rate))
    for _ in range(52):
        middle = (low + high) / 2
        rising = seen / middle > (sites * noticed / (1 - middle[:, None] * noticed)).sum(axis=1)
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return high, seen * np.log(high) + (sites * np.log1p(-high[:, None] * noticed)).sum(axis=1)


def fit_occupancy(weeks: np.ndarray, idle: int, seen: int, days: np.ndarray,
                  sites: np.ndarray) -> tuple[float, float, float]:
    """Occupancy, chance of detection per survey day, and log-likelihood, at its maximum.

    At the ``seen`` sites with detections, ``weeks[n - 1]`` weeks of ``n`` survey days had
    one, and the other weeks had ``idle`` survey days in all. ``days`` and ``sites`` are as above.
    """
    if not seen:
        return 0.0, 0.0, 0.0
    rate = np.geomspace(*RATES, 600)
    while True:
        occupancy, fit = _best_occupancy(rate, seen, days, sites)
        fit += (weeks * np.log(-np.expm1(-rate[:, None] * np.array(WEEK_DAYS)))).sum(axis=1) - idle * rate
        top = int(fit.argmax())
        around = rate[max(top - 1, 0)], rate[min(top + 1, len(rate) - 1)]
        if around[1] <= around[0] * (1 + 1e-9):
            return float(occupancy[top]), float(-np.expm1(-rate[top])), float(fit[top])
        rate = np.append(np.geomspace(*around, 40), rate[top])
        rate.sort()


def occupancy_model(history: DataFrame) -> DataFrame:
    """Per species, the share of sites it uses and its chance of being photographed per survey day.

    ``history`` is a detection history by week (see ``visits.detection_history``).
    An occupied site detects the species in a week of n survey days with
    probability 1 - (1 - daily_detection)^n, any other site never. Spark reduces
    the history to one row per species for the sites with detections and one per
    number of survey days for the others; the fit needs no more than these.
    """
    ship_package(history.sparkSession)
    found = [f"found{n}" for n in WEEK_DAYS]
    sites = history.groupBy("species", "site_code").agg(
        F.sum(F.when(F.col("detected"), 0).otherwise(F.col("survey_days"))).alias("idle"),
        F.max("detected").alias("seen"),
        *[F.count_if(F.col("detected") & (F.col("survey_days") == n)).alias(c) for n, c in zip(WEEK_DAYS, found)])
    kinds = sites.groupBy("species", "seen", F.when(~F.col("seen"), F.col("idle")).alias("days")).agg(
        F.count(F.lit(1)).alias("sites"), F.sum("idle").alias("idle"), *[F.sum(c).alias(c) for c in found])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        with_any, without = rows[rows["seen"]], rows[~rows["seen"]]
        seen, total = int(with_any["sites"].sum()), int(rows["sites"].sum())
        best = fit_occupancy(with_any[found].sum().to_numpy(float), int(with_any["idle"].sum()), seen,
                             without["days"].to_numpy(float), without["sites"].to_numpy(float))
        return pd.DataFrame([(rows["species"].iloc[0], total, seen, seen / total, *best)])

    return kinds.groupBy("species").applyInPandas(
        fit, "species string, sites long, sites_detected long, naive_occupancy double, occupancy double, "
             "daily_detection double, log_likelihood double")
