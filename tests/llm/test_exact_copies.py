import hashlib
import re

from pyspark.sql import functions as F

from tidewatch.llm.exact_copies import exact_copies


def expected(rows):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, (_, t) in enumerate(rows)}
    groups = {}
    for i, (d, _) in enumerate(rows):
        groups.setdefault(norm[i], []).append(d)
    out = []
    for i, (d, _) in enumerate(rows):
        ids = groups[norm[i]]
        out.append((d, min((x is None, x or 0, x) for x in ids)[2], len(ids), hashlib.sha256(norm[i].encode()).hexdigest()))
    return sorted(out, key=repr)


def found(rows):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=repr)


ROWS = [(5, "a  b"), (3, "a\n\tb"), (9, " a b"), (None, "a b"), (None, "only this"), (4, None), (8, ""), (7, " "),
        (2, "x" * 300_000), (1, "x" * 300_000), (6, "twice"), (6, "twice"), (10, "A b")]


def written(spark, rows, path, mode="append"):
    extra = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("own")).coalesce(1)
    extra.write.mode(mode).parquet(path)


def test_matches_brute_force_also_when_all_digests_clash(spark, tmp_path):
    written(spark, ROWS, str(tmp_path / "docs.parquet"))
    for digest in ({}, {"digest": lambda text: F.encode(F.substring(text, 1, 1), "utf-8")}):
        got = exact_copies(spark, str(tmp_path), "docs.parquet", **digest).collect()
        assert found(got) == expected(ROWS)
        assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_later_files_meet_known_texts(spark, tmp_path):
    folder, state = str(tmp_path), str(tmp_path / "state")
    written(spark, [], str(tmp_path / "docs.parquet"))
    assert exact_copies(spark, folder, "docs.parquet", state).count() == 0
    written(spark, ROWS[:6], str(tmp_path / "docs.parquet"))
    assert found(exact_copies(spark, folder, "docs.parquet", state).collect()) == expected(ROWS[:6])
    written(spark, ROWS[6:], str(tmp_path / "docs.parquet"))
    assert found(exact_copies(spark, folder, "docs.parquet", state).collect()) == expected(ROWS)
