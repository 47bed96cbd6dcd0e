import random

import pyarrow as pa

from tidewatch.llm import words
from tidewatch.llm.near_documents import drop_near_duplicates, near_duplicates, shingle_sets


def expected(docs, n):
    sets = {}
    for d, t in docs.items():
        ws = (t or "").lower().split()
        sets[d] = {tuple(ws[i:i + n]) for i in range(max(1, len(ws) - n + 1))} if ws else set()
    group = {d: d for d in docs}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {d: (len(sets[d]), root(d), root(d) == d) for d in docs}


def test_matches_brute_force(spark):
    rng = random.Random(2)
    stock = [f"W{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = rng.choices(stock, k=rng.randint(1, 150))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(stock)
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(texts)
    docs = dict(enumerate([*texts, None, "", " \t", texts[0].lower(), "one", "ONE"]))
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(rows, 2).collect()}
    assert got == expected(docs, 2)


def test_first_texts_of_a_worker_are_empty(monkeypatch):
    monkeypatch.setattr(words, "_POWERS", {})
    found, first = shingle_sets(pa.array(["", None]), 5)
    assert len(found) == 0 and list(first) == [0, 0, 0]


def test_odd_rows(spark):
    same = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame(
        [(3, same, "p"), (3, same, "p"), (1, same + " more", None), (None, same, "q"), (None, "all alone", "r"),
         (5, None, "s"), (6, "", "t")], "doc_id long, text string, name string")
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        [(1, same + " more", None), (None, "all alone", "r"), (5, None, "s"), (6, "", "t")], key=repr)
    assert near_duplicates(rows.where("doc_id > 9")).count() == 0


def test_unrelated_texts_without_or_with_one_doc_id_all_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])]
    copies = [(None, texts[0].upper()), (7, texts[2] + " more"), (8, texts[3])]
    kept = drop_near_duplicates(spark.createDataFrame(rows + copies, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower().removesuffix(" more")) for r in kept) == [(d or 0, t) for d, t in rows]
