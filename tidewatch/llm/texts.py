"""Texts compressed one by one, to be moved at less than half their size."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def closed(text: Column) -> Column:
    """UTF-8 bytes of a text, compressed, behind their number; null counts as empty."""

    @F.pandas_udf("binary")
    def close(texts: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd", 1)
        data = ((t or "").encode() for t in texts)
        return pd.Series([len(d).to_bytes(4, "little") + codec.compress(d, asbytes=True) for d in data], dtype=object)

    return close(text)


def opened(text: bytes) -> bytes:
    """The bytes that :func:`closed` compressed."""
    return pa.Codec("zstd").decompress(text[4:], int.from_bytes(text[:4], "little"), asbytes=True)
