"""Joins against small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (in rows) that is shipped to every executor.
BROADCAST_ROW_LIMIT = 200_000

# Parts into which each key's rows are dealt when its values are too many to broadcast.
SALTS = 32


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``dim`` only after checking it is within ``max_rows``.

    Above the bound the plain DataFrame is returned and Spark plans a
    shuffle join (AQE still switches to a broadcast if the runtime size is
    small). The check runs one count over the dimension table only.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def join_per_key(rows: DataFrame, dim: DataFrame, keys: list[str], how: str = "inner",
                 max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join many rows with ``dim``, a table of a few rows per key.

    One key may hold a large share of ``rows``, so they are never hashed by
    ``keys`` alone: up to ``max_rows`` rows, ``dim`` is broadcast; a larger one is
    repeated for each of ``SALTS`` parts, into which a hash of the whole row deals
    every key's rows. ``how`` may be inner, left, left_semi or left_anti. ``dim`` is
    counted first, so pass a saved table if it is costly to compute.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return rows.join(F.broadcast(dim), keys, how)
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int")
    parts = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_salt", salt).join(parts, [*keys, "_salt"], how).drop("_salt")
