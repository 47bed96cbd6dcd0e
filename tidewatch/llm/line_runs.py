"""Deleting later copies of repeated line runs, by prefix doubling over line suffixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import saved, without, word_count

ADDED = ("n_lines", "n_removed")
ROW = ["_doc", "_text"]


def _line_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line that has words, with the shortest long enough runs at it.

    ``place`` orders all lines of the corpus; ``at`` counts the lines with words
    within the document and ``line`` all of them. ``ahead`` and ``back`` are the
    numbers of lines, starting and ending here, that first hold ``min_words``
    words (0 if the document ends before).
    """
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(x).alias("a"), F.xxhash64(F.lit("line"), x).alias("b"),
        word_count(x).alias("words")))
    filled = F.filter(lines, lambda x: x["words"] > 0)

    def enough(window: Column) -> Column:
        """Lines of ``window`` until the words suffice; 0 if they never do."""
        found = F.aggregate(window, F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("n")),
                            lambda s, x: F.when(s["words"] >= min_words, s).otherwise(
                                F.struct((s["words"] + x["words"]).alias("words"), (s["n"] + 1).alias("n"))))
        return F.when(found["words"] >= min_words, found["n"]).otherwise(0)

    def suffix(x: Column, at: Column) -> Column:
        single, start = x["words"] >= min_words, F.greatest(at - min_words + 2, F.lit(1))
        ahead = enough(F.slice("lines", at + 1, F.lit(min_words)))
        back = enough(F.reverse(F.slice("lines", start, at + 2 - start)))
        return F.struct(at.alias("at"), x["line"].alias("line"), x["a"].alias("a"), x["b"].alias("b"),
                        F.when(single, 1).otherwise(ahead).alias("ahead"), F.when(single, 1).otherwise(back).alias("back"))

    # Only the finished entries are exploded, so no line carries its whole document along.
    return docs.select(*ROW, filled.alias("lines")).select(*ROW, F.inline(F.transform("lines", suffix)))


def _first_places(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Of each run of lines found more than once, the first place (``first``)."""
    place = F.struct(*ROW, "at")
    return (runs.groupBy(*keys).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("_n"))
            .where("_n > 1").drop("_n"))


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines (``_doc``, ``_text``, ``line``) covered by a run that also begins earlier.

    ``docs`` has one row for each ``_doc`` and ``_text``.
    A suffix is a document from one line on. Suffixes are ranked by their first
    line, then by two, four and more: the rank of a run of 2n lines follows from
    the ranks of its two halves. Here the rank of a run is the first place where
    it begins, and runs found once drop out, as no longer run at them can repeat.
    The suffixes that share a prefix of n lines form one interval, found for any
    n by two ranks that overlap; all of its places but the first are copies. The
    shortest runs with ``min_words`` words from each line on, and up to each line,
    together cover exactly the maximal repeated runs with that many words.
    """
    suffixes = saved(_line_suffixes(docs, min_words), "suffixes")
    first = _first_places(suffixes, ["a", "b"])
    ranks = saved(suffixes.join(first, ["a", "b"]).drop("a", "b"), "ranks-1")
    later = F.struct(*ROW, "at") != F.col("first")
    copies = [ranks.where((F.col("ahead") == 1) & later).select(*ROW, F.col("at").alias("low"), F.col("at").alias("high"))]
    longest = ranks.agg(F.max(F.greatest("ahead", "back"))).first()[0] or 0
    at_line, rank, length = ranks.drop("first"), ranks.select(*ROW, "at", "first"), 1
    windows = (at_line.where("ahead > 1").select(*ROW, F.col("at").alias("low"), F.col("ahead").alias("n"))
               .union(at_line.where("back > 1").select(*ROW, F.expr("at - back + 1"), "back")).distinct())
    while length < longest:
        # Runs of length to 2 * length lines: two ranks of that length that meet or overlap.
        own = windows.where((F.col("n") > length) & (F.col("n") <= 2 * length))
        halves = (own.join(rank.select(*ROW, F.col("at").alias("low"), F.col("first").alias("one")), [*ROW, "low"])
                  .withColumn("at", F.col("low") + F.col("n") - length)
                  .join(rank.select(*ROW, "at", F.col("first").alias("two")), [*ROW, "at"])
                  .withColumn("at", F.col("low")))
        same = _first_places(halves, ["n", "one", "two"])
        copies.append(halves.join(same, ["n", "one", "two"]).where(later)
                      .select(*ROW, "low", (F.col("low") + F.col("n") - 1).alias("high")))
        if 2 * length < longest:
            pairs = rank.withColumnRenamed("first", "one").join(
                rank.select(*ROW, (F.col("at") - length).alias("at"), F.col("first").alias("two")), [*ROW, "at"])
            rank = saved(pairs.join(_first_places(pairs, ["one", "two"]), ["one", "two"])
                         .select(*ROW, "at", "first"), f"ranks-{2 * length}")
        length *= 2
    covered = copies[0].select(*ROW, F.col("low").alias("at"))
    for more in copies[1:]:
        covered = covered.union(more.select(*ROW, F.explode(F.sequence("low", "high")).alias("at")))
    return covered.distinct().join(at_line.select(*ROW, "at", "line"), [*ROW, "at"]).drop("at")


def drop_repeated_lines(docs: DataFrame, min_words: int = 4) -> DataFrame:
    """Delete every later copy of a run of lines with at least ``min_words`` words.

    Lines are told apart exactly, as split at line feeds. Runs may span lines
    without words; those lines stay. Copies count within a document as well as
    between documents, and the one in the smallest ``doc_id`` stays (null first,
    then by a hash of the text). Rows that agree in ``doc_id`` and text count as
    one document and are treated alike. A document keeps its row even if no line
    is left; null texts stay null. Takes DataFrame functions only.

    Returns the columns of ``docs`` (``doc_id``, ``text`` are needed), with what
    is left as ``text``, and ``n_lines`` and ``n_removed``. Input columns named
    like an added one are replaced.
    """
    rows = (without(docs, ADDED).withColumn("_doc", F.col("doc_id"))
            .withColumn("_text", F.xxhash64("text")))
    gone = repeated_lines(rows.where("text is not null").select(*ROW, "text").withColumn(
        "_doc", F.struct("_doc")).dropDuplicates(ROW), min_words)
    gone = gone.groupBy(*ROW).agg(F.sort_array(F.collect_list("line")).alias("_gone"))
    lines = F.split("text", "\n")
    # One mark per line up to the last deleted one, from the gaps between deleted lines.
    stays = F.flatten(F.transform("_gone", lambda line, i: F.concat(
        F.array_repeat(F.lit(True), line - F.coalesce(F.get("_gone", i - 1), F.lit(-1)) - 1), F.array(F.lit(False)))))
    marked = F.arrays_zip(lines.alias("line"), stays.alias("stays"))
    kept = F.transform(F.filter(marked, lambda x: F.coalesce(x["stays"], F.lit(True))), lambda x: x["line"])
    joined = rows.withColumn("_doc", F.struct("_doc")).join(gone, ROW, "left")
    return joined.select(
        *[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(c)
          if c == "text" else F.col(f"`{c}`") for c in without(docs, ADDED).columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))
