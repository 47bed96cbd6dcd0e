"""Removing passages that an earlier document already has, by seeds extended to repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import saved, without
from tidewatch.llm.texts import closed, opened
from tidewatch.llm.words import WORDS, RangeHashes, Words, slices
from tidewatch.session import ship_package

ADDED = ("n_words", "n_removed")
KEY = ["_doc", "_text"]

# Words in a seed.
SEED = 4

# Stands for a null doc_id, before all others.
NO_ID = -2**63


def window_seeds(words: Words, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share one seed.

    Of the ``seed``-word groups in a window of ``length`` words, the one with the
    smallest hash is the window's seed, so equal windows have equal seeds.
    Returns for each stretch the text, the first window, the number of windows,
    the hash of the seed and that of all words in the stretch.
    """
    ranges, n = RangeHashes(words.hashes, WORDS), len(words.hashes)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(n - seed + 1)
    groups = ranges.of(at, at + seed)
    windows = n - length + 1
    least, place = groups[:windows].copy(), np.arange(windows)
    for i in range(1, length - seed + 1):
        other = groups[i:i + windows]
        less = other < least
        least[less] = other[less]
        place[less] = np.flatnonzero(less) + i
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = text[:windows] == text[length - 1:]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (place[1:] != place[:-1]) | (text[1:windows] != text[:windows - 1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(np.cumsum(inside)[start] - 1, inside.sum()))
    return text[start], start, count, least[start], ranges.of(start, start + count + length - 1)


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names.split())


def _kinds(docs: DataFrame, length: int) -> DataFrame:
    """Seed and hash of each kind of stretch, with the first and last document that a batch has it in."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                text, _, _, seed, stretch = window_seeds(Words(part.column(2)), length, SEED)
                doc = part.column(0).to_numpy()[text]
                order = np.lexsort((doc, stretch))
                seed, stretch, doc = seed[order], stretch[order], doc[order]
                new = np.append(True, stretch[1:] != stretch[:-1])[:len(doc)]
                lowest = doc[new][np.cumsum(new) - 1]
                ends = new | (np.append(new[1:], True)[:len(doc)] & (doc != lowest))
                yield _batch("seed stretch _doc", seed[ends].view(np.int64), stretch[ends].view(np.int64), doc[ends])

    return docs.mapInArrow(find, "seed long, stretch long, _doc long")


def _places(docs: DataFrame, length: int) -> DataFrame:
    """Every stretch where it stands. ``place`` holds the first window and the number of windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                words = Words(part.column(2))
                text, start, count, _, stretch = window_seeds(words, length, SEED)
                place = (start - words.first[text] << 8) + count
                yield _batch("stretch _doc _text place", stretch.view(np.int64),
                             *(part.column(i).to_numpy()[text] for i in (0, 1)), place)

    return docs.mapInArrow(find, "stretch long, _doc long, _text long, place long")


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """Hash of each window in the given stretches (``spans``) of a text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pa.RecordBatch.from_arrays([
                *batch.columns[:2], pa.array([opened(x.as_py()) for x in batch.column(2)], pa.binary()).cast(pa.string()),
                batch.column(3)], names=batch.schema.names)
            for part in slices(whole, 2):
                words, some = Words(part.column(2)), part.column(3)
                text = np.repeat(np.arange(len(part)), np.diff(some.offsets.to_numpy()))
                start, count = (some.flatten().field(i).to_numpy() for i in (0, 1))
                number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                text, start = np.repeat(text, count), np.repeat(start, count) + number
                at = start + words.first[text]
                yield _batch("_doc _text start window", *(part.column(i).to_numpy()[text] for i in (0, 1)), start,
                             RangeHashes(words.hashes, WORDS).of(at, at + length).view(np.int64))

    return texts.mapInArrow(find, "_doc long, _text long, start long, window long")


def _kept_words(text: bytes, spans: list[dict], length: int) -> tuple[int, int, str]:
    words = text.split()
    gone = bytearray(len(words))
    for span in spans:
        n = span["n"] + length - 1
        gone[span["start"]:span["start"] + n] = b"\1" * n
    kept = [w for w, g in zip(words, gone) if not g] if spans else words
    return len(words), sum(gone), b" ".join(kept).decode()


def drop_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove the words of every passage of ``length`` or more words that an earlier document has.

    Each window of ``length`` words is found by its seed, a short group of words
    chosen by its content alone. Windows in a row with one seed form a stretch.
    Stretches join on their hash, which extends a seed both ways at once; where
    a seed stands in differing stretches, the repeat ends inside them, and their
    single windows are compared. All windows that begin in a document with a
    smaller ``doc_id`` are found this way, and together they cover the maximal
    repeats. Windows are judged on the input, not on what is left of it.

    Words are separated by blanks, tabs and line ends and compared unchanged.
    ``length`` is at most 255. ``doc_id`` must be an integer; null counts as the smallest. Documents that
    share a ``doc_id`` don't remove each other's words. Returns the columns of
    ``docs`` (``doc_id``, ``text`` are needed), with the words that are left,
    joined by blanks, as ``text`` ("" for null), and ``n_words`` and ``n_removed``.
    Input columns named like an added one are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_words long, n_removed long, text string")
    def left(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_kept_words(opened(t), [] if s is None else list(s), length)
                             for t, s in zip(text, spans)], columns=["n_words", "n_removed", "text"])

    rows = (without(docs, ADDED)
            .withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
            .withColumn("_text", F.xxhash64("text")))
    texts = rows.select(*KEY, "text")
    # Batches send each kind of stretch once or twice, so a frequent seed stays small; all of its kinds meet here.
    met = (_kinds(texts, length).repartition("seed").groupBy("seed", "stretch")
           .agg(F.min("_doc").alias("first"), F.max("_doc").alias("last")))
    kinds = F.count(F.lit(1)).over(Window.partitionBy("seed"))
    known = met.withColumn("differ", kinds > 1).where("differ or first < last").drop("seed", "last")
    found = saved(_places(texts, length).join(known, "stretch").where("_doc > first or differ").select(
        *KEY, F.shiftright("place", 8).alias("start"), F.col("place").bitwiseAND(255).alias("n"),
        (F.col("_doc") > F.col("first")).alias("copied")), "stretches")
    # Both joins below move the same texts, so Spark moves them once.
    moved = rows.withColumn("_closed", closed(F.col("text"))).drop("doc_id", "text")
    span = F.struct("start", "n")
    unsure = found.where("not copied").distinct().groupBy(*KEY).agg(F.collect_list(span).alias("spans"))
    windows = _windows(moved.join(unsure, KEY).select(*KEY, "_closed", "spans"), length)
    first = windows.groupBy("window").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last")).where("first < last")
    single = windows.join(first, "window").where("_doc > first").select(*KEY, "start", F.lit(1).cast("long").alias("n"))
    # Repeated rows find the same spans, which count once.
    gone = (found.where("copied").select(*KEY, "start", "n").union(single)
            .groupBy(*KEY).agg(F.collect_set(span).alias("_spans")))
    result = moved.join(gone, KEY, "left").withColumn("_left", left("_closed", "_spans"))
    doc_id = F.when(F.col("_doc") != NO_ID, F.col("_doc")).cast(docs.schema["doc_id"].dataType)
    own = {"doc_id": doc_id, "text": F.col("_left.text")}
    return result.select(*[own.get(c, F.col(f"`{c}`")).alias(c) for c in without(docs, ADDED).columns],
                         "_left.n_words", "_left.n_removed")
