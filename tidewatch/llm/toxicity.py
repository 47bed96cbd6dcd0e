"""Toxicity scores from averaged subword embeddings under a linear softmax."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import ship_package

# Rows of the embedding table, numbers in each, distinct words in a stretch of text.
BUCKETS, WIDTH, STRETCH = 1 << 17, 8, 25

# Texts that must have a subword before it gets a weight, and the pull of all weights towards zero.
RARE, DECAY = 20, 1e-5

# Words whose weights a task keeps at most.
KEPT = 200_000


def subwords(word: str) -> list[int]:
    """Table rows of a word: the word itself and its groups of three and four UTF-8 bytes."""
    edged = b"<%b>" % word.strip(".,;:!?|()").encode("utf-8", "replace")
    parts = [edged, *(edged[i:i + 3] for i in range(len(edged) - 2)), *(edged[i:i + 4] for i in range(len(edged) - 3))]
    return [crc32(p) % BUCKETS for p in parts]


def distinct_words(text: str | None) -> list[str]:
    """Words of a text in lower case, each where it first stands, so that mere repetition adds nothing."""
    return list(dict.fromkeys((text or "").lower().split()))


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each subword towards "toxic", and the weight of no words at all."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None, known: dict[str, float]) -> float:
        """Probability that the most toxic stretch of the whole text makes it toxic."""
        words = distinct_words(text)
        values = np.fromiter(map(known.__getitem__, words), float, len(words))
        sums = np.add.reduceat(values, np.arange(0, len(words), STRETCH)) if words else np.zeros(1)
        return float(1 / (1 + np.exp(-self.bias - sums.max() / STRETCH)))


class _Known(dict):
    """Weights of words, worked out when first met."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights.tolist()  # quicker than an array for a few entries at a time

    def __missing__(self, word: str) -> float:
        parts = subwords(word)
        value = sum(map(self.weights.__getitem__, parts)) / len(parts)
        if len(self) >= KEPT:
            self.clear()
        self[word] = value
        return value


def calibrated(values: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn ``values`` into log odds, by Newton steps on smoothed labels."""
    goal = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, found = np.stack([values, np.ones(len(values))], 1), np.zeros(2)

    def loss(at: np.ndarray) -> float:
        return float(weight @ (np.logaddexp(0, x @ at) - goal * (x @ at)))

    for _ in range(50):
        odds = 1 / (1 + np.exp(-x @ found))
        bend = (x * (weight * odds * (1 - odds))[:, None]).T @ x + 1e-9 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (weight * (odds - goal)))
        while np.abs(step).max() > 1e-6 and loss(found - step) > loss(found):
            step /= 2
        found = found - step
    return float(found[0]), float(found[1])


def fit(texts: list[str], toxic: np.ndarray, share: float, steps: int = 60, seed: int = 7) -> ToxicityModel:
    """Train subword embeddings and the softmax over their averages together.

    A word is the average of its subwords' embeddings, a stretch of ``STRETCH``
    words the average of its words (short ones are filled up with nothing), and
    a text is as toxic as its most toxic stretch. ``share`` is the true share of
    toxic texts; examples are weighted to match it. As the softmax is linear, the
    passes over the texts only need the embeddings' products with its weights.
    Every fifth text is kept apart, to turn the result into probabilities.
    """
    rng = np.random.default_rng(seed)
    ids: dict[str, int] = {}
    words = [np.array([ids.setdefault(w, len(ids)) for w in distinct_words(t)], np.int64) for t in texts]
    packed, sizes = array("i"), np.zeros(len(ids), np.int64)
    for i, word in enumerate(ids):
        packed.extend(parts := subwords(word))
        sizes[i] = len(parts)
    rows, owner = np.frombuffer(packed, np.int32), np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    counts = np.array([max(1, -(-len(w) // STRETCH)) for w in words])
    first = np.cumsum(counts) - counts
    used = np.concatenate(words)
    # Rare subwords tell single texts apart, not toxic from clean ones; they stay at zero.
    often = np.bincount(rows, np.bincount(used, minlength=len(ids))[owner], BUCKETS) >= RARE
    rows, owner = rows[often[rows]], owner[often[rows]]
    stretch = np.concatenate([f + np.arange(len(w)) // STRETCH for f, w in zip(first, words)])
    del words
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean())) / len(texts)
    apart = np.arange(len(texts)) % 5 == 0  # these only calibrate
    learned = np.where(apart, 0, weight) * 1.25
    table = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    softmax = rng.normal(0, 0.5, WIDTH)  # row of "toxic" minus row of "clean"
    values = [table, softmax, np.array([np.log(share / (1 - share))])]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        table, softmax, bias = values
        word = np.bincount(owner, (table @ softmax)[rows], len(sizes)) / sizes
        sums = np.bincount(stretch, word[used], counts.sum()) / STRETCH
        most = np.maximum.reduceat(sums, first)
        error = learned * (1 / (1 + np.exp(-bias - most)) - toxic)
        # Only the most toxic stretch of each text takes part in the step back.
        at = np.zeros(len(sums))
        top = np.flatnonzero(sums == np.repeat(most, counts))
        at[top] = np.repeat(error, counts)[top]
        back = np.bincount(used, at[stretch], len(sizes)) / STRETCH / sizes
        row = np.bincount(rows, back[owner], BUCKETS)
        slopes = [np.outer(row, softmax) + DECAY * table, table.T @ row, np.array([error.sum()])]
        for value, slope, (mean, square) in zip(values, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    scale, shift = calibrated(most[apart], toxic[apart], 5 * weight[apart])
    return ToxicityModel((values[0] @ values[1] * often * scale).astype(np.float32), shift)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, max_chars: int = 100_000,
          total_chars: int = 20_000_000) -> ToxicityModel:
    """Fit a model on at most ``sample`` labelled texts of at most ``max_chars`` characters.

    Together they have at most ``total_chars`` characters, as the driver holds them. Half of the sample is toxic, as far as there are such rows; which rows take
    part depends on a hash of ``doc_id`` alone. Rows that are held out, or lack
    a label, text or ``doc_id``, are left out. With labels of one kind only,
    every text gets the share of that kind as its score, just off 0 or 1.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    found = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = (found.get(1, 0) + 0.01) / (sum(found.values()) + 0.02)
    picked = [r for y in found for r in known.where(F.col("toxic") == y).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2).collect()]
    chosen = docs.sparkSession.createDataFrame(picked, labels.select("doc_id", "toxic").schema)
    so_far = F.sum(F.length("text")).over(Window.orderBy(F.xxhash64("doc_id", "text")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    rows = (docs.select("doc_id", "text").where(F.length("text").between(1, max_chars))
            .join(F.broadcast(chosen), "doc_id").limit(sample)
            .withColumn("_chars", so_far).where(F.col("_chars") <= total_chars)
            .select("text", "toxic").collect())
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    order = sorted(range(len(rows)), key=lambda i: (rows[i]["text"], toxic[i]))
    return fit([rows[i]["text"] for i in order], toxic[order], share)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of whole texts from 0 to 1; null and blank texts get what no words are worth."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Known(model.weights)  # belongs to the task, so a worker keeps nothing of it afterwards
        for texts in batches:
            yield pd.Series([model.score(t, known) for t in texts], dtype=float)

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Documents whose toxicity is below ``threshold``, with all their columns."""
    ship_package(docs.sparkSession)
    return docs.where(toxicity(F.col("text"), train(docs, labels)) < threshold)
