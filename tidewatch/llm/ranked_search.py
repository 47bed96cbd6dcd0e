"""Exact ranked search of many queries at once, over trees of documents and of queries.

A document scores the sum, over a query's terms, of the term's weight times the
document's value for it. A tree node of documents holds the greatest value of
each term below it, one of queries the terms of all queries below it. The product
of two nodes bounds every score between them; if it can't reach the weakest of
the scores that the queries already have, the whole pair is left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import saved
from tidewatch.session import ship_package

# Letters and digits in lower case, and all bytes of other characters; the rest parts terms.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

# Children of a tree node, levels below the roots, and cells of a batch's table of values.
FAN, LEVELS, CELLS = 8, 2, 4_000_000

# Queries searched in one pass over the documents, and the share of documents searched first.
QUERIES, FIRST = 4096, 16
NO_ID = np.iinfo(np.int64).max


def text_terms(text: str | None) -> list[bytes]:
    """Terms of a text, with repeats."""
    return (text or "").encode("utf-8", "replace").translate(TERMS).split()


@dataclass
class Queries:
    """Queries of one pass: their terms as numbers, and the weight of each term."""

    terms: list[np.ndarray]
    weights: np.ndarray
    floor: np.ndarray
    k: int

    def __post_init__(self):
        heaviest = [tuple(t[np.argsort(-self.weights[t], kind="stable")][:3]) for t in self.terms]
        self.order = sorted(range(len(self.terms)), key=heaviest.__getitem__)
        self.nodes = {level: [self._node(some) for some in self._parts(FAN ** level)] for level in range(1, LEVELS + 1)}

    def _parts(self, size: int) -> list[list[int]]:
        return [self.order[i:i + size] for i in range(0, len(self.order), size)]

    def _node(self, members: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Members of a node, their terms, and a table of weights, one column per member."""
        columns = np.unique(np.concatenate([self.terms[i] for i in members]))
        table = np.zeros((len(columns), len(members)))
        for j, i in enumerate(members):
            at = np.searchsorted(columns, self.terms[i])
            table[at, j] = self.weights[self.terms[i]]
        return np.array(members), columns, table


class _Best:
    """The best scores of each query so far, and the score that a new document must reach."""

    def __init__(self, queries: Queries):
        self.k, self.reach = queries.k, np.maximum(queries.floor, 1.0)
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries.terms]

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.reach[query]
        if not good.any():
            return
        scores = np.concatenate([self.found[query][0], scores[good]])
        ids = np.concatenate([self.found[query][1], ids[good]])
        top = np.lexsort((ids, -scores))[:self.k]
        self.found[query] = scores[top], ids[top]
        if len(top) == self.k:
            self.reach[query] = max(self.reach[query], scores[top[-1]])


def search_batch(values: np.ndarray, ids: np.ndarray, queries: Queries, best: _Best) -> None:
    """Search documents, one row of ``values`` each, from both roots downwards."""
    order = np.argsort((values * queries.weights.astype(np.float32)).argmax(1), kind="stable")
    size = FAN ** LEVELS
    rows = np.zeros((-(-len(ids) // size) * size, values.shape[1]), np.float32)
    rows[:len(ids)] = values[order]
    ids = np.concatenate([ids[order], np.full(len(rows) - len(ids), NO_ID)])
    tops = {0: rows}
    for level in range(1, LEVELS + 1):
        tops[level] = tops[level - 1].reshape(-1, FAN, rows.shape[1]).max(1)

    def descend(level: int, node: int, places: np.ndarray) -> None:
        members, columns, table = queries.nodes[level][node]
        bound = tops[level][np.ix_(places, columns)].astype(np.float64) @ table.max(1)
        below = (places[bound >= best.reach[members].min()][:, None] * FAN + np.arange(FAN)).ravel()
        if not len(below):
            return
        if level > 1:
            for child in range(node * FAN, min((node + 1) * FAN, len(queries.nodes[level - 1]))):
                descend(level - 1, child, below)
            return
        scores = rows[np.ix_(below, columns)].astype(np.float64) @ table
        for j, query in enumerate(members):
            best.add(query, scores[:, j], ids[below])

    for root in range(len(queries.nodes[LEVELS])):
        descend(LEVELS, root, np.arange(len(tops[LEVELS])))


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: terms with repeats, and how often each numbered term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                words = text_terms(text.as_py())
                here = {numbers[w]: n for w, n in Counter(words).items() if w in numbers}
                sizes.append(len(words))
                terms.append(list(here))
                times.append(list(here.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "size", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, size long, terms array<int>, times array<long>")


def _searched(counted: DataFrame, queries: Queries, documents: int, length: int) -> DataFrame:
    """The best documents of each task for each query."""
    width = len(queries.weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = _Best(queries), max(FAN ** LEVELS, CELLS // width)
        for whole in batches:
            for start in range(0, len(whole), step):
                batch = whole.slice(start, step)
                terms, times = batch.column(2), batch.column(3).flatten().to_numpy()
                row = np.repeat(np.arange(len(batch)), np.diff(terms.offsets.to_numpy()))
                size = batch.column(1).to_numpy()
                damping = 100 - 50 + 50 * size * documents // length
                values = np.zeros((len(batch), width), np.float32)
                values[row, terms.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 20 * damping[row])
                search_batch(values, batch.column(0).fill_null(NO_ID).to_numpy(), queries, best)
        number = np.repeat(np.arange(len(best.found)), [len(s) for s, _ in best.found])
        scores, ids = (np.concatenate([f[i] for f in best.found]).astype(np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                         names=["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query long, doc_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked(docs: DataFrame, items: list, kind: str, k: int) -> DataFrame | None:
    """Ranks for the queries of one pass, given as rows of id and text; None if there are none."""
    spark, by_id = docs.sparkSession, {}
    for item, text in items:
        by_id.setdefault(item, set()).update(text_terms(text))
    by_id = {item: terms for item, terms in by_id.items() if terms}
    if not by_id:
        return None
    numbers = {t: i for i, t in enumerate(sorted(set().union(*by_id.values())))}
    counted = saved(_counted(docs, numbers), "term-counts")
    documents, length = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    if not length:
        return None
    weights = np.full(len(numbers), math.log(2 * documents + 2))
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.log((2 * documents + 2) / (2 * holding + 1))
    queries = Queries([np.array(sorted(map(numbers.get, terms))) for terms in by_id.values()],
                      np.floor(1000 * weights), np.ones(len(by_id)), k)
    early = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0, F.lit(False))
    first = saved(_best(_searched(counted.where(early), queries, documents, length), k), "early-ranks")
    # All others must reach the last score of a list that is already full.
    for query, score in first.where(F.col("rank") == k).select("query", "score").collect():
        queries.floor[query] = score
    rest = _searched(counted.where(~early), queries, documents, length)
    names = spark.createDataFrame(list(enumerate(by_id)), f"query long, item_id {kind}")
    return (_best(first.drop("rank").unionByName(rest), k).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents for the text of each item, found exactly.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are not used. Terms are stretches of letters, digits and
    characters beyond ASCII, with A-Z in lower case. Rare terms weigh more, repeats
    in a document count ever less, and long documents are damped.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by
    ``doc_id``, null last. Documents without any of an item's terms are no hits, so an item
    may have fewer rows or none. Rows with one ``item_id`` are one item with all their
    terms; repeated documents are ranked one by one. Items are taken in blocks of about
    ``QUERIES``, each searched against all documents.
    """
    ship_package(docs.sparkSession)
    blocks = -(-items.count() // QUERIES)
    kind = items.schema["item_id"].dataType.simpleString()
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    found = [_ranked(docs, items.where(block == i).select("item_id", "text").collect(), kind, k) for i in range(blocks)]
    nothing = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, [f for f in found if f is not None], nothing)
