"""Groups of near-duplicate documents: banded MinHash, Bayesian pruning, exact check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import saved
from tidewatch.llm.components import components
from tidewatch.llm.texts import closed, opened
from tidewatch.llm.words import WORDS, RangeHashes, Words, mixed, slices
from tidewatch.session import ship_package

# Bands of minimum hashes, hashes in each. At similarity 0.8, one pair in 13,000 shares no band.
BANDS, HEIGHT = 24, 5

# Hashes compared at a time, and the chance at which a pair that is similar enough may be given up.
STEP, MISS = 20, 1e-6

# Sets that a task compares with each other at once.
BLOCK = 1000


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of several texts in a row, and where each text's begin.

    A text with fewer words has its whole sequence as one; one without words has none.
    """
    words = Words(texts, lower=True)
    have = np.diff(words.first)
    count = np.where(have >= n, have - n + 1, np.minimum(have, 1))
    text = np.repeat(np.arange(len(have)), count)
    start = words.first[text] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    found = RangeHashes(words.hashes, WORDS).of(start, np.minimum(start + n, words.first[text + 1]))
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1]))[:len(text)]
    return found[new], np.searchsorted(text[new], np.arange(len(have) + 1))


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    """Size, 64-bit name and minimum hashes of each document's shingle set."""
    factors = mixed(np.arange(1, BANDS * HEIGHT + 1, dtype=np.uint64)) | np.uint64(1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                found, first = shingle_sets(part.column(2), n)
                size = np.diff(first)
                full = np.flatnonzero(size)
                least = np.zeros((len(size), len(factors)), np.uint32)
                name = np.zeros(len(size), np.uint64)
                if len(full):
                    for i, factor in enumerate(factors):
                        least[full, i] = np.minimum.reduceat((found * factor) >> np.uint64(32), first[full])
                    name[full] = mixed(np.add.reduceat(mixed(found), first[full]) + size[full].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(size, pa.int64()), pa.array(name.view(np.int64)),
                     pa.array([row.tobytes() for row in least], pa.binary())],
                    names=["_doc", "_text", "size", "name", "least"])

    return docs.mapInArrow(find, "_doc long, _text long, size long, name long, least binary")


def least_matches(similarity: float) -> list[tuple[int, int]]:
    """Hashes compared so far, and the matches below which a pair is given up.

    With every similarity equally likely beforehand, m matches among n hashes
    leave a chance that the similarity is ``similarity`` or more; below ``MISS``
    the pair is not worth comparing further.
    """
    grid = (np.arange(100_000) + 0.5) / 100_000
    bounds = []
    for n in range(STEP, BANDS * HEIGHT + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            odds = np.exp(log - log.max())
            if odds[grid >= similarity].sum() / odds.sum() >= MISS:
                bounds.append((n, m))
                break
    return bounds


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the candidate pairs (``a``, ``b``) whose whole shingle sets are similar enough."""
    bounds = least_matches(percent / 100)

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(len(batch), -1)
                        for i in (2, 3))
            left, matches, start = np.arange(len(batch)), np.zeros(len(batch), int), 0
            for stop, least in bounds:
                matches[left] += (one[left, start:stop] == two[left, start:stop]).sum(1)
                left, start = left[matches[left] >= least], stop
            yield batch.select(["a", "b"]).take(pa.array(left))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                (one, i), (two, j) = (shingle_sets(pa.array([opened(t.as_py()).decode() for t in part.column(c)],
                                                            pa.large_string()), n) for c in (2, 3))
                good = []
                for k in range(len(part)):
                    x, y = one[i[k]:i[k + 1]], two[j[k]:j[k + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    def with_both(rows: DataFrame, table: DataFrame, column: str) -> DataFrame:
        one = table.select(F.col("name").alias("a"), F.col(column).alias("one"))
        two = table.select(F.col("name").alias("b"), F.col(column).alias("two"))
        return rows.join(one, "a").join(two, "b").select("a", "b", "one", "two")

    rest = with_both(pairs, sketches, "least").mapInArrow(promising, "a long, b long")
    return saved(with_both(rest, texts, "closed").mapInArrow(similar, "a long, b long"), "similar")


def _bridges(group: pd.DataFrame, bounds: list[tuple[int, int]], n: int, percent: int) -> pd.DataFrame:
    """Links from the rows that ask to other components in their buckets, one for each component."""
    group = group.sort_values(["bucket", "asks"], ignore_index=True)
    least = np.frombuffer(b"".join(group["least"]), np.uint32).reshape(len(group), -1)
    found, first = shingle_sets(pa.array([opened(t).decode() for t in group["closed"]], pa.large_string()), n)
    names, found = np.unique(found, return_inverse=True)
    size, bucket, component = np.diff(first), group["bucket"].to_numpy(), group["component"].to_numpy()
    name, asks, links = group["name"].to_numpy(), group["asks"].to_numpy(), []
    own = np.zeros(len(names), bool)
    for u in np.flatnonzero(asks):
        near = np.arange(np.searchsorted(bucket, bucket[u]), np.searchsorted(bucket, bucket[u], "right"))
        near = near[~asks[near] & (component[near] != component[u])]
        matches, start = np.zeros(len(near), int), 0
        for stop, enough in bounds:
            matches += (least[near, start:stop] == least[u, start:stop]).sum(1)
            near, matches, start = near[matches >= enough], matches[matches >= enough], stop
        if len(near):
            own[found[first[u]:first[u + 1]]] = True
            step = np.cumsum(size[near]) - size[near]
            at = np.repeat(first[near] - step, size[near]) + np.arange(size[near].sum())
            both = np.add.reduceat(own[found[at]].astype(int), step)
            own[found[first[u]:first[u + 1]]] = False
            good = near[100 * both >= percent * (size[u] + size[near] - both)]
            links += [(name[u], name[v]) for v in good[np.unique(component[good], return_index=True)[1]]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Sets of ``words``-word shingles (A-Z in lower case) that are equal count as
    one. Sets that share a band of minimum hashes are candidates. In each such
    bucket all are compared with two: the one that shares most buckets, and the
    first. Where a bucket then still holds several groups, those outside its
    largest are compared with all others in it, block by block. So every candidate
    pair is either compared or already connected, and no list of all pairs is
    written. Pairs are given up early by their minimum hashes, and links are
    confirmed on the whole sets.

    Returns ``doc_id``, ``_text`` (a hash of the text), ``_group`` (a number of the group's
    own; null for documents without words), ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept`` (whether it is the
    document's own). Documents without words are linked with nothing. Null
    ``doc_id`` counts only where a group has no other.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("_doc"), F.xxhash64("text").alias("_text"), "text")
    all_ = saved(_sketches(rows, words), "sketches")
    sets = all_.where("size > 0").groupBy("name").agg(F.first("least").alias("least"), F.min("_text").alias("_text"))
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("least", i * (4 * HEIGHT) + 1, F.lit(4 * HEIGHT))))
    buckets = sets.select("name", F.explode(bands).alias("bucket"))
    buckets = saved(buckets.join(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket"),
                    "shared-buckets")
    # The set that shares most buckets is likely the one that its copies were made from.
    company = F.struct(F.sum("n").alias("company"), "name")
    ends = (buckets.join(buckets.groupBy("name").agg(company.alias("most")), "name").groupBy("bucket")
            .agg(F.min("name").alias("low"), F.max("most")["name"].alias("high")))
    buckets = saved(buckets.drop("n").join(ends, "bucket"), "buckets")
    shared = buckets.select("name").distinct()
    sketches = saved(sets.join(shared, "name"), "candidates")
    texts = saved(rows.where("text is not null").select("_text", closed(F.col("text")).alias("closed"))
                  .join(sketches.select("name", "_text"), "_text")
                  .groupBy("name").agg(F.first("closed").alias("closed")), "texts")
    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    pairs = (buckets.select(F.col("name").alias("a"), F.explode(F.array("low", "high")).alias("b"))
             .where("a != b").select(*ordered).distinct())
    links = _verified(pairs, sketches, texts, words, percent)

    group = components(links).withColumnRenamed("node", "name")
    placed = buckets.select("bucket", "name").join(group, "name", "left").withColumn(
        "component", F.coalesce("component", "name"))
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    split = parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts")
    mixed_ = saved(placed.join(split, "bucket"), "split-buckets")
    sizes = mixed_.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    total = max(1, mixed_.count() // BLOCK)
    rows_ = (mixed_.join(sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")), "bucket")
             .withColumn("outside", F.col("component") != F.col("main"))
             .withColumn("own", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod("bucket", F.lit(total))).otherwise(F.col("bucket"))))
    # Each block of those outside meets each block of the whole bucket.
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = rows_.where("outside").withColumn("i", F.col("own")).withColumn("j", every).withColumn("asks", F.lit(True))
    asked = rows_.withColumn("i", every).withColumn("j", F.col("own")).withColumn("asks", F.lit(False))
    bounds = least_matches(percent / 100)
    more = (asking.unionByName(asked).select("name", "bucket", "component", "task", "i", "j", "asks")
            .join(sketches.select("name", "least").join(texts, "name"), "name").groupBy("task", "i", "j")
            .applyInPandas(lambda g: _bridges(g, bounds, words, percent), "a long, b long"))
    group = components(links.union(saved(more, "bridges")))

    found = all_.join(group.withColumnRenamed("node", "name"), "name", "left").withColumn(
        "component", F.when(F.col("size") > 0, F.coalesce("component", "name")))
    first = found.where("size > 0").groupBy("component").agg(F.min("_doc").alias("_first"))
    return found.join(first, "component", "left").select(
        F.col("_doc").alias("doc_id"), "_text", F.col("component").alias("_group"), F.col("size").alias("n_shingles"),
        F.coalesce("_first", "_doc").alias("component_id"),
        F.coalesce(F.col("_doc") == F.coalesce("_first", "_doc"), F.col("_first").isNull()).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The one with the smallest ``doc_id`` stays; documents without words all stay,
    except repeated rows. Groups stay apart even if they share a ``doc_id`` or have
    none. See :func:`near_duplicates`.
    """
    # Those kept of one group agree in doc_id.
    kept = near_duplicates(docs, words, percent).where("kept").groupBy(
        "_group", F.when(F.col("_group").isNull(), F.struct("doc_id", "_text")).alias("_empty")).agg(
        F.min("doc_id").alias("doc_id"), F.min("_text").alias("_text")).select(F.struct("doc_id").alias("_id"), "_text")
    rows = docs.withColumn("_id", F.struct("doc_id")).withColumn("_text", F.xxhash64("text"))
    return rows.join(kept, ["_id", "_text"], "semi").dropDuplicates(["_id", "_text"]).select(*docs.columns)
