"""Packing tokenized documents into sequences of fixed length by length patterns."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import numbered, saved
from tidewatch.llm.token_ids import text_ids
from tidewatch.session import ship_package

# Patterns whose repeat counts are fitted at most, and steps of the fit.
PATTERNS, STEPS = 20_000, 300


def length_patterns(counts: np.ndarray) -> np.ndarray:
    """Sets of two or three lengths that fill a sequence exactly, one per row (0: unused).

    ``counts[n]`` is the number of pieces of length ``n``; the last index is the
    length of a sequence. Only lengths that occur take part. Of more than
    ``PATTERNS`` sets of three, evenly spread ones are taken.
    """
    full = len(counts) - 1
    there = np.flatnonzero(counts[:full])
    there = there[there > 0]
    two = np.stack([full - there, there, 0 * there], 1)
    a, b = np.meshgrid(there, there, indexing="ij")
    c = full - a - b
    good = (a >= b) & (b >= c) & (c > 0)
    good &= counts[np.where(good, c, 0)] > 0
    three = np.stack([a[good], b[good], c[good]], 1)
    three = three[:: max(1, -(-len(three) // PATTERNS))]
    return np.concatenate([two[(two[:, 0] >= two[:, 1]) & (counts[two[:, 0]] > 0)], three])


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come nearest to ``counts`` in least squares.

    Each step multiplies the repeats by the ratio of wanted to present lengths,
    which keeps them from falling below zero.
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    repeats = np.ones(len(patterns))
    goal = wanted[patterns].sum(1)
    for _ in range(STEPS):
        have = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(counts))
        have[0] = 0
        repeats *= goal / np.maximum(have[patterns].sum(1), 1e-12)
    return repeats


def _filling(left: np.ndarray, room: int) -> list[int]:
    """Lengths that fill ``room``: exactly by one or two if possible, else the longest that fits first."""
    found: list[int] = []
    while room:
        if left[room]:
            return [*found, room]
        low = np.flatnonzero((left[1:room] > 0) & (left[room - 1:0:-1] > 0)) + 1
        low = low[(low * 2 != room) | (left[low] > 1)]
        if len(low):
            return [*found, int(room - low[0]), int(low[0])]
        fits = np.flatnonzero(left[1:room])
        if not len(fits):
            break
        n = int(fits[-1]) + 1
        left[n] -= 1
        found.append(n)
        room -= n
    return found


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how often each is used, so that every piece has a place.

    Fitted repeats are rounded down to what is there. What remains is packed
    longest first, each filling as often as the counts allow, so the work
    depends on the number of lengths and not on the number of pieces.
    """
    left, full = counts.astype(np.int64), len(counts) - 1
    left[0] = 0
    plan = [((full,), int(left[full]))] if left[full] else []
    left[full] = 0
    patterns = length_patterns(left)
    repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64) if len(patterns) else []
    for row, times in zip(patterns.tolist(), repeats, strict=True):
        lengths = tuple(n for n in row if n)
        times = min(int(times), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times > 0:
            plan.append((lengths, times))
            for n in lengths:
                left[n] -= times
    while left.any():
        first = int(np.flatnonzero(left)[-1])
        left[first] -= 1
        lengths = (first, *_filling(left.copy(), full - first))
        left[first] += 1
        times = min(int(left[n]) // lengths.count(n) for n in lengths)
        plan.append((lengths, times))
        for n in lengths:
            left[n] -= times
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Tokenize documents and cut those above ``length`` tokens into pieces.

    A document's tokens are its text's ids and ``end_id``. All pieces but the
    first have ``length`` tokens. Returns ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids_crc32`` of each piece.
    """
    ship_package(docs.sparkSession)
    names = ("piece", "start", "length", "ids_crc32")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(batch.column(1)):
                ids = np.array([*text_ids(text.as_py() or "", tokenizer), end_id], "<u4")
                stops = range(len(ids) - (len(ids) - 1) // length * length, len(ids) + 1, length)
                start = 0
                for k, stop in enumerate(stops):
                    rows.append((i, k, start, stop - start, crc32(ids[start:stop].tobytes())))
                    start = stop
            index, piece, *rest = (pa.array(c, pa.int64()) for c in zip(*rows)) if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(index), piece.cast(pa.int32()), *rest], names=["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack documents into as few sequences of at most ``length`` tokens as the patterns allow.

    Documents are tokenized once with the vocabulary file ``tokenizer`` (at the
    same path on every executor). Only the histogram of piece lengths reaches
    the driver, which decides what lengths share a sequence; the n-th piece of a
    length then takes the n-th place made for that length.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset`` (its place there, without gaps).
    Null text counts as empty and still has its end token. Repeated documents are
    packed one by one; other columns of ``docs`` are not used.
    """
    pieces = saved(token_pieces(docs, tokenizer, length, end_id), "pieces")
    counts = np.zeros(length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places: list[tuple[int, int, int, int]] = []
    used, sequence = np.zeros(length + 1, np.int64), 0
    for lengths, times in plan_sequences(counts):
        offset = 0
        for n in lengths:
            places.append((n, int(used[n]), sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    lengths_, firsts, sequences, offsets = np.array(sorted(places), np.int64).reshape(-1, 4).T
    # One increasing key for length and number, so that a binary search finds the run of places.
    keys = (lengths_ << 48) + firsts

    @F.pandas_udf("sequence_id long, offset long")
    def place(n: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, (n.to_numpy() << 48) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + number.to_numpy() - firsts[run],
                             "offset": offsets[run]})

    return (numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_number")
            .withColumn("_place", place("length", "_number"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "_place.*"))
