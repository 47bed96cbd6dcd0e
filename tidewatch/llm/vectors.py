"""Helpers for embedding vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has a direction.

    Null and zero vectors and those with null or non-finite components drop out.
    """
    return vectors.where(F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def directions(embeddings: pd.Series) -> np.ndarray:
    """Vectors of length one in double precision, one per row."""
    rows = np.stack(embeddings.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_length(embeddings: pd.Series, find: Callable[[np.ndarray], np.ndarray]) -> pd.Series:
    """The row that ``find`` gives for each vector's direction; it gets vectors of one length at a time."""
    parts = [pd.Series(list(find(directions(some))), some.index) for _, some in embeddings.groupby(embeddings.map(len))]
    return pd.concat(parts).sort_index() if parts else pd.Series([], dtype=object)
