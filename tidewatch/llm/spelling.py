"""Spelling variants: words that differ in one character from a far more frequent one.

Near words are found in a full-text index of the vocabulary. One wrong character
leaves either the first or the second half of a word whole. So each half is
matched exactly, from the outer end of the word inwards, and the search goes on
across the other half with one error allowed. The second case is the first one
on reversed words, so an index over each direction of the words serves both.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import saved
from tidewatch.operators.dims import join_per_key
from tidewatch.session import ship_package

# Latin-1 letters, A-Z in lower case; every other character parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
END = 10

# Words that a task counts before it passes them on, words of one index, and words of one half before it is split.
COUNTED, INDEXED, SPLIT = 300_000, 60_000, 20_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; words are runs of A-Z, a-z and U+00C0 to U+00FF."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in found], pa.string()),
                                               pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split(b" "))
                if len(found) > COUNTED:
                    yield counts()
                    found.clear()
        yield counts()

    return (docs.select("text").mapInArrow(count, "word string, n long").where("word != ''")
            .groupBy("word").agg(F.sum("n").alias("n")))


class WordIndex:
    """Full-text index of distinct words, searched from a word's first letter onwards.

    The text holds the reversed words between end marks, so that a backward search
    reads them forwards. ``steps`` lists each letter with the places where it
    precedes a suffix, in order; one binary search there extends a range of suffixes.
    """

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\n" + b"\n".join(w[::-1] for w in words) + b"\n", np.uint8).astype(np.int64)
        self.size, rank, width = len(text), text, 1
        while True:  # suffixes ranked by their first ``width`` letters
            _, rank = np.unique(rank * (self.size + 256) + np.roll(rank, -width), return_inverse=True)
            width *= 2
            if rank.max() == self.size - 1:
                break
        self.places = np.argsort(rank)
        self.before = text[self.places - 1]
        self.steps = np.sort(self.before * self.size + np.arange(self.size))
        self.letters = np.unique(text[text != END])
        self.starts = np.flatnonzero(text == END)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that have ``letter`` before those of the given ranges."""
        return tuple(np.searchsorted(self.steps, letter * self.size + at) for at in (low, high))

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every range with every letter that may precede it, as positions in ``low`` and letters."""
        narrow = high - low <= len(self.letters)
        few, many = np.flatnonzero(narrow), np.flatnonzero(~narrow)
        sizes = (high - low)[few]
        at = np.repeat(low[few] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs = np.unique(np.repeat(few, sizes) * 256 + self.before[at])
        pairs = np.concatenate([pairs[pairs % 256 != END], (many[:, None] * 256 + self.letters).ravel()])
        return pairs // 256, pairs % 256

    def near(self, words: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched and an indexed word that differ in one letter behind the first ``exact`` ones."""
        sizes = np.array([len(w) for w in words])
        table = np.zeros((len(words), sizes.max(initial=0) + 1), np.int64)
        for i, word in enumerate(words):
            table[i, :len(word)] = np.frombuffer(word, np.uint8)
        whole = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), len(self.starts))
        wrong, pairs = [np.zeros(0, np.int64)] * 3, []
        for i in range(table.shape[1]):
            word, low, high = whole
            open_ = exact[word] <= i
            which, letter = self.branches(low[open_], high[open_])
            base = np.flatnonzero(open_)[which]
            branch = word[base], *self.extend(low[base], high[base], letter)
            # A letter too many in the indexed word: it is passed, and the searched one is still to come.
            word, low, high = (np.concatenate(x) for x in zip(wrong, branch))
            done = sizes[word] == i
            first, last = self.extend(low[done], high[done], np.full(done.sum(), END))
            hit = first < last
            pairs.append((word[done][hit], np.searchsorted(self.starts, self.places[first[hit]])))
            word, low, high = word[~done], low[~done], high[~done]
            wrong = word, *self.extend(low, high, table[word, i])
            # Another letter instead of the searched one, or none.
            other = (letter != table[branch[0], i]) & (sizes[branch[0]] > i)
            missing = open_ & (sizes[whole[0]] > i)
            wrong = [np.concatenate(x) for x in zip(wrong, (b[other] for b in branch), (w[missing] for w in whole))]
            wrong = [w[wrong[1] < wrong[2]] for w in wrong]
            word, low, high = (w[sizes[whole[0]] > i] for w in whole)
            whole = word, *self.extend(low, high, table[word, i])
        return tuple(np.concatenate(x) for x in zip(*pairs))


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words among the rows of one task; ``exact`` is null for indexed words."""
    index = rows[rows["exact"].isna()].drop_duplicates("turned", ignore_index=True)
    asked = rows[rows["exact"].notna()]
    if index.empty or asked.empty:
        return pd.DataFrame({"word": [], "near": [], "near_n": []})
    letters = [[w.encode("latin-1") for w in part["turned"]] for part in (index, asked)]
    at, found = WordIndex(letters[0]).near(letters[1], asked["exact"].to_numpy(np.int64))
    return pd.DataFrame({"word": asked["word"].to_numpy()[at], "near": index["word"].to_numpy()[found],
                         "near_n": index["n"].to_numpy()[found]}).drop_duplicates()


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """Pairs of distinct words that differ in exactly one inserted, deleted or replaced character.

    ``words`` has ``word`` and ``n``. Words meet where the half that must match is
    equal. A half that very many words share is split into blocks of both sides.
    Returns ``word``, ``near`` and ``near_n`` (the latter's ``n``), each pair in both orders.
    """
    def half(size: Column, backward: Column) -> Column:
        return F.floor((size + backward) / 2).cast("int")

    both = words.select("word", "n", F.posexplode(F.array("word", F.reverse("word"))).alias("backward", "turned"))
    size, backward = F.length("word"), F.col("backward")
    asked = both.withColumn("exact", half(size, backward)).withColumn("key", F.substring("turned", F.lit(1), F.col("exact")))
    # An indexed word may be one character longer or shorter than the searched one.
    sizes = F.array_distinct(F.transform(F.array(F.greatest(size - 1, F.lit(shortest)), size, size + 1),
                                         lambda s: half(s, backward)))
    index = (both.withColumn("_half", F.explode(sizes)).withColumn("key", F.substring("turned", F.lit(1), F.col("_half")))
             .drop("_half").withColumn("exact", F.lit(None).cast("int")))
    rows = saved(asked.unionByName(index, allowMissingColumns=True), "word-halves")
    large = saved(rows.groupBy("backward", "key").count().where(F.col("count") > SPLIT)
                  .select("backward", "key", F.ceil(F.col("count") / SPLIT).cast("int").alias("blocks")), "common-halves")
    rows = join_per_key(rows, large, ["backward", "key"], "left").na.fill(1, ["blocks"])
    own, others = F.pmod(F.xxhash64("word"), F.col("blocks")), F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = rows.withColumn("other", F.explode(others)).withColumn(
        "block", F.when(F.col("exact").isNull(), F.struct(own.alias("a"), F.col("other").cast("long").alias("b")))
        .otherwise(F.struct(F.col("other").cast("long").alias("a"), own.alias("b"))))
    tasks = 1 + rows.count() // (2 * INDEXED)
    return (rows.withColumn("task", F.pmod(F.xxhash64("backward", "key", "block"), F.lit(tasks)))
            .select("task", "backward", "word", "turned", "n", "exact").groupBy("task", "backward")
            .applyInPandas(_search, "word string, near string, near_n long").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """Last form that each word's forms lead to; every round doubles the way gone."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(ahead, "root", "left"), "word-roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Group words with the more frequent word that they are likely a misspelling of.

    ``docs`` has ``text``; other columns are not used, and null or empty texts have no
    words. All words of at least ``shortest`` characters and ``least`` occurrences over
    all texts take part. Of the words one character away, the most frequent one is a
    word's ``form``, if it is at least ``times`` as frequent; ties go to the first in
    code-point order.

    Returns one row per word: ``word``, ``form`` (or null), ``root`` (where forms lead in
    the end; the word itself without a form), ``n``, ``n_near`` (words one character
    away) and ``form_n`` (occurrences of the form, or null).
    """
    ship_package(docs.sparkSession)
    words = saved(word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= least)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    likely = -F.col("best.less") >= times * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(likely, F.col("best.near")).alias("form"),
        F.when(likely, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
