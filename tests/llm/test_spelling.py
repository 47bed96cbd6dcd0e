import random
import re
from collections import Counter

import pytest

from tidewatch.llm import spelling
from tidewatch.llm.spelling import spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:])


def expected(texts, shortest=6, least=5, times=5):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t))
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(rows)


def made_up_texts(rng):
    """Invented words over few letters, with misspelled copies at all places."""
    stock = ["".join(rng.choice("abcÉ×") for _ in range(rng.randint(5, 9))) for _ in range(150)]
    stock += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "baaaaa", "aaaaab"]
    for word in list(stock):
        for _ in range(4):
            i = rng.randrange(len(word) + 1)
            stock.append(word[:i] + rng.choice(["", "a", "c", "ÿ"]) + word[i + rng.randint(0, 1):])
    weights = [rng.choice([1, 3, 20, 120]) for _ in stock]
    return [rng.choice([" ", "-", "7 "]).join(rng.choices(stock, weights, k=200)).replace("b", rng.choice("bB")) for _ in range(150)]


@pytest.mark.parametrize("indexed,split", [(60_000, 20_000), (100, 15)])
def test_matches_brute_force(spark, monkeypatch, indexed, split):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    monkeypatch.setattr(spelling, "SPLIT", split)
    chain = ["qqqqqq " * 200, "qqqqqc " * 30, "qqqqcc " * 5]
    texts = [*made_up_texts(random.Random(indexed)), *chain, None, "", "日本語 abcabc" * 4000]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int").repartition(3)
    got = sorted(map(tuple, spelling_variants(rows).collect()), key=lambda r: r[0])
    want = expected(texts)
    assert got == want
    assert any(root not in (word, form) for word, form, root, *_ in want)


def test_no_words(spark):
    rows = spark.createDataFrame([(None,), ("too few words here",)], "text string")
    assert spelling_variants(rows).count() == spelling_variants(rows.where("false")).count() == 0
