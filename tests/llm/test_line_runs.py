from tidewatch.llm.line_runs import drop_repeated_lines


def expected(docs, min_words):
    """Delete what lies in a long enough run that also begins at an earlier place."""
    lines = {d: t.split("\n") for d, t in docs.items()}
    filled = {d: [i for i, x in enumerate(ls) if x.split()] for d, ls in lines.items()}
    seen, gone = {}, {d: set() for d in docs}
    for d in sorted(docs):
        for s in range(len(filled[d])):
            for e in range(s + 1, len(filled[d]) + 1):
                run = tuple(lines[d][i] for i in filled[d][s:e])
                if run in seen and seen[run] < (d, s) and sum(len(x.split()) for x in run) >= min_words:
                    gone[d] |= set(filled[d][s:e])
                seen.setdefault(run, (d, s))
    return {d: "\n".join(x for i, x in enumerate(ls) if i not in gone[d]) for d, ls in lines.items()}


def test_matches_brute_force(spark):
    import random
    rng = random.Random(5)
    parts = ["a", "b", "c d", "", "one two three four", "e", "long line of six words here"]
    docs = {d: "\n".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for d in range(60)}
    docs[70] = "\n".join(["x"] * 30)
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    for min_words in (1, 4, 9):
        got = {r.doc_id: r.text for r in drop_repeated_lines(rows, min_words).collect()}
        assert got == expected(docs, min_words)


def test_odd_rows(spark):
    same = "first line with words\nsecond line with words"
    rows = spark.createDataFrame(
        [(1, same, "p", 7), (1, same, "q", 8), (2, same, None, None), (None, "other words in a line", "r", 1),
         (3, None, "s", 2), (4, "", None, 3)],
        "doc_id long, text string, first string, n_lines int")
    out = drop_repeated_lines(rows)
    assert out.columns == ["doc_id", "text", "first", "n_lines", "n_removed"]
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([(1, same, "p", 2, 0), (1, same, "q", 2, 0), (2, "", None, 2, 2),
                          (None, "other words in a line", "r", 1, 0), (3, None, "s", 0, 0),
                          (4, "", None, 1, 0)], key=repr)
    assert drop_repeated_lines(rows.where("doc_id > 9")).count() == 0


def test_repeated_rows_lose_lines_alike(spark):
    first, second = "first line with words\nsecond line with words", "own line\nfirst line with words\nsecond line with words"
    rows = spark.createDataFrame([(1, first), *[(2, second)] * 3, *[(None, "x")] * 2], "doc_id long, text string")
    got = sorted((tuple(r) for r in drop_repeated_lines(rows).collect()), key=repr)
    assert got == sorted([(1, first, 2, 0), *[(2, "own line", 3, 2)] * 3, *[(None, "x", 1, 0)] * 2], key=repr)


def test_long_text_that_repeats_itself(spark):
    """Ten thousand lines, every second one a copy, are worked on in one go."""
    lines = [f"number {i // 2} of the long list" if i % 2 else f"own line {i} of this text" for i in range(10_000)]
    lines += [x for x in lines if x.startswith("number")]
    (row,) = drop_repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    assert (row.n_lines, row.n_removed) == (15_000, 5_000)
    assert row.text == "\n".join(lines[:10_000])
