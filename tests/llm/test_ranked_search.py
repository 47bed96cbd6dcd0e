import math
import random
import re
from collections import Counter

import pytest

from tidewatch.llm import ranked_search
from tidewatch.llm.ranked_search import rank_documents


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, k):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted, out = {}, []
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, query in wanted.items():
        scores = []
        for d, c in counts:
            m = 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in query)
            if score > 0:
                scores.append((-score, d is None, d or 0))
        out += [(item, rank, None if missing else d, -s) for rank, (s, missing, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("at_once", [4096, 20])
def test_matches_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES", at_once)
    rng = random.Random(3)
    stock = [*(f"w{i}" for i in range(60)), "É", "straße", "don't", "_", "x-1"]
    weights = [1 / (i + 1) for i in range(len(stock))]
    docs = [(i, " ".join(rng.choices(stock, weights, k=rng.randint(0, 90)))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(80)]  # ties beyond the end of the list
    docs += [(None, docs[5][1]), (None, None), (2000, ""), (2001, "W1 " * 30_000), (7, "w1 w2"), (7, "w1 w2")]
    items = [(i, " ".join(rng.choices(stock, k=rng.randint(1, 25)))) for i in range(70)]
    items += [(90, docs[5][1]), (91, None), (92, "?!"), (93, "nowhere"), (94, "w1"), (94, "W2"), (None, "É")]
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"), 50).collect()
    assert sorted(map(tuple, got), key=repr) == expected(docs, items, 50)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "some words")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert rank_documents(docs.where("false"), items).count() == rank_documents(docs, items.where("false")).count() == 0


def test_most_pairs_are_left_out(monkeypatch):
    """Documents on other subjects than a query never get a score of their own."""
    import numpy as np
    rng, subjects = np.random.default_rng(1), 40
    queries = ranked_search.Queries([np.arange(s * 10, s * 10 + 10) for s in range(subjects)],
                                    np.full(subjects * 10, 1000.0), np.ones(subjects), 5)
    values = np.zeros((4096, subjects * 10), np.float32)
    subject = rng.integers(0, subjects, len(values))
    for i, s in enumerate(subject):
        values[i, s * 10 + rng.choice(10, 6, False)] = rng.integers(1, 9, 6)
    best, scored = ranked_search._Best(queries), []
    add = best.add
    monkeypatch.setattr(best, "add", lambda q, scores, ids: (scored.append(len(scores)), add(q, scores, ids)))
    ranked_search.search_batch(values, np.arange(len(values)), queries, best)
    assert sum(scored) < 0.4 * len(values) * subjects
    for q in range(subjects):
        assert best.found[q][0][-1] == np.sort(values[:, queries.terms[q]].sum(1) * 1000)[-5]
