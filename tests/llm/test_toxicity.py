import random

from pyspark.sql import functions as F

from tidewatch.llm.toxicity import drop_toxic, held_out, toxicity, train


def made_up_rows(n):
    """Invented texts, a third of them with an insult, spelled wrongly in every fifth of those."""
    rng = random.Random(1)
    stock = ["".join(rng.choice("abdeghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    docs, labels = [], []
    for d in range(n):
        words, toxic = rng.choices(stock, k=rng.randint(5, 120)), d % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["idiott", "sscum"] if d % 5 == 0 else ["idiot", "scum"])
        docs.append((d, " ".join(words), "note"))
        labels.append((d, int(toxic)))
    return docs, labels


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = made_up_rows(1500)
    rows = spark.createDataFrame([*docs, (None, None, None), (5000, "", "x"), (5001, "scum " * 50000, "x")],
                                 "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (None, 1), (7000, 0), (7001, None)], "doc_id long, toxic int")
    model = train(rows, marks, sample=1200)
    got = rows.join(marks, "doc_id").where(held_out(F.col("doc_id"))).select(
        (toxicity(F.col("text"), model) >= 0.7).cast("int").alias("said"), "toxic").collect()
    assert sum(r.said == r.toxic for r in got) > 0.93 * len(got), (
        model.bias, [(a, b, sum((r.said, r.toxic) == (a, b) for r in got)) for a in (0, 1) for b in (0, 1)])
    kept = drop_toxic(rows, marks)
    assert kept.columns == rows.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert None in ids and 5000 in ids and 5001 not in ids
    assert drop_toxic(rows.where("doc_id < 0"), marks).count() == 0
    assert drop_toxic(rows, marks.where("toxic = 0")).count() == rows.count()
