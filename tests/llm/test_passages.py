import random
from zlib import crc32

from tidewatch.llm.passages import drop_repeated_passages


def expected(docs, length):
    first, out = {}, {}
    words = {d: (t or "").encode().split() for d, t in docs.items()}
    for d, ws in words.items():
        for i in range(len(ws) - length + 1):
            w = tuple(ws[i:i + length])
            first[w] = min(first.get(w, d), d)
    for d, ws in words.items():
        gone = set()
        for i in range(len(ws) - length + 1):
            if first[tuple(ws[i:i + length])] < d:
                gone |= set(range(i, i + length))
        out[d] = (len(ws), len(gone), b" ".join(w for i, w in enumerate(ws) if i not in gone).decode())
    return out


def made_up_texts(rng):
    """Texts put together for this test from a small stock of words and shared passages."""
    stock = ["a", "b", "é", "word", "W,ord", " x", "long-word"]
    shared = [[rng.choice(stock) for _ in range(rng.randint(5, 60))] for _ in range(6)]
    docs = {}
    for d in range(120):
        ws = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(shared)) if rng.random() < 0.6 else [rng.choice(stock) for _ in range(rng.randint(1, 40))]
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "edit%d" % rng.randint(0, 3)
            ws += part
        docs[d] = "".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in ws)
    docs[200], docs[201], docs[202] = None, "a " * 400, "a " * 399
    return docs


def test_matches_brute_force(spark):
    docs = made_up_texts(random.Random(3))
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(rows).collect()}
    assert got == expected(docs, 13)


def test_odd_rows(spark):
    same = " ".join(f"w{i}" for i in range(20))
    rows = spark.createDataFrame(
        [(1, same, "p", 7), (1, same, "q", 8), (1, "x " + same, "q", 8), (None, "x " + same, None, None), (4, "", "r", 1)],
        "doc_id long, text string, stretch string, n_words int")
    out = drop_repeated_passages(rows)
    assert out.columns == ["doc_id", "text", "stretch", "n_words", "n_removed"]
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([(1, "", "p", 20, 20), (1, "", "q", 20, 20), (1, "", "q", 21, 21),
                          (None, "x " + same, None, 21, 0), (4, "", "r", 0, 0)], key=repr)
    assert drop_repeated_passages(rows.where("doc_id > 9")).count() == 0


def test_texts_of_one_doc_id_with_like_checksums_stay_apart(spark):
    same, seen, i = " ".join(f"w{i}" for i in range(20)), {}, 0
    while True:  # until a text without the passage agrees with one that has it in 24 bits of the checksum
        copy, other = f"{same} {i}", f"{i} " + " ".join(f"v{i}" for i in range(25))
        seen[crc32(copy.encode()) % (1 << 24)] = copy
        if copy := seen.get(crc32(other.encode()) % (1 << 24)):
            break
        i += 1
    rows = spark.createDataFrame([(1, same), (2, copy), (2, other)], "doc_id long, text string")
    got = {(r.doc_id, r.text) for r in drop_repeated_passages(rows).collect()}
    assert got == {(1, same), (2, copy.split()[-1]), (2, other)}


def test_spans_of_repeated_rows_count_once(spark):
    rng = random.Random(8)
    first, second = (" ".join(f"{x}{rng.randrange(10**6)}" for _ in range(300)) for x in "ab")
    rows = [(1, first), (2, second)] + [(3, f"{first} own {second}")] * 2000
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("doc_id", "text", "n_removed").count()
    assert {tuple(r) for r in got.collect()} == {(1, first, 0, 1), (2, second, 0, 1), (3, "own", 600, 2000)}
