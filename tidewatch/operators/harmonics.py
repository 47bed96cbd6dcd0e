"""A harmonic tide model per site, for times without a logger reading."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.timefmt import epoch_seconds
from tidewatch.operators.combine import averaged_readings
from tidewatch.operators.dims import join_per_key
from tidewatch.session import saved, ship_package

# Speeds of the tidal constituents M2, S2, N2, K1 and O1 in degrees per hour.
SPEEDS = (28.9841042, 30.0, 28.4397295, 15.0410686, 13.9430356)

# Shortest record that tells constituents of near speeds apart.
MIN_DAYS = 30

# Times count from 2000-01-01, which keeps the angles small.
START = 946_684_800


def _angles() -> list[tuple[float, Column]]:
    """Speed in radians per hour and angle at ``ts`` of each constituent."""
    hours = (epoch_seconds("ts") - START) / 3600
    return [(math.radians(s), hours * math.radians(s)) for s in SPEEDS]


def _terms() -> list[Column]:
    return [F.lit(1.0), *[f(a) for _, a in _angles() for f in (F.cos, F.sin)]]


def fit_tides(readings: DataFrame, min_days: float = MIN_DAYS) -> DataFrame:
    """Least-squares coefficients of the tide model per site: ``site_code``, ``tide``.

    Spark sums the products of the model's terms in one pass; per site, only these
    sums are solved. Sites with less than ``min_days`` between the first and last
    depth, or without unique coefficients, are absent.
    """
    ship_package(readings.sparkSession)
    terms = _terms()
    k = len(terms)
    rows = averaged_readings(readings, ["depth"]).filter("depth is not null").select(
        "site_code", "ts", *[t.alias(f"x{i}") for i, t in enumerate(terms)], F.col("depth").alias(f"x{k}"))
    pairs = [(a, b) for a in range(k) for b in range(a, k + 1)]
    sums = rows.groupBy("site_code").agg(
        (F.max(epoch_seconds("ts")) - F.min(epoch_seconds("ts"))).alias("seconds"),
        F.array(*[F.avg(F.col(f"x{a}") * F.col(f"x{b}")) for a, b in pairs]).alias("products"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = []
            for site, products in zip(batch["site_code"], batch["products"]):
                square = np.zeros((k, k + 1))
                for (a, b), v in zip(pairs, products):
                    square[a, b] = v
                    if b < k:
                        square[b, a] = v
                sizes = np.linalg.eigvalsh(square[:, :k])
                if sizes[0] > 1e-13 * sizes[-1]:
                    fits.append((site, np.linalg.solve(square[:, :k], square[:, k])))
            yield pd.DataFrame(fits, columns=["site_code", "tide"])

    return sums.filter(F.col("seconds") >= min_days * 86400).select("site_code", "products").mapInPandas(
        solve, "site_code string, tide array<double>")


def predict_tides(photos: DataFrame, readings: DataFrame) -> DataFrame:
    """Modelled water level and its change per hour at the time of each photo.

    Photos outside the readings' period count too; those without a time, or at a
    site without a model, are absent.
    """
    tides = saved(fit_tides(readings), "tide-models")
    coefficient = F.col("tide")
    depth = sum((coefficient[i] * t for i, t in enumerate(_terms())), F.lit(0.0))
    change = sum((speed * (coefficient[2 * i + 2] * F.cos(a) - coefficient[2 * i + 1] * F.sin(a))
                  for i, (speed, a) in enumerate(_angles())), F.lit(0.0))
    taken = photos.filter("ts is not null").select("obs_id", "site_code", "ts")
    return join_per_key(taken, tides, ["site_code"]).select(
        "obs_id", "site_code", "ts", depth.alias("predicted_depth"), change.alias("predicted_change_m_per_hour"))
