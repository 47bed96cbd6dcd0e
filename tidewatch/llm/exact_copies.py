"""Exact copies among whole texts, by a stateful stream over the files of a table.

The stream keeps one entry per distinct text, on disk and for ever: its digest,
the document that came first by its id, where that document's row stands, and
the number of copies. Files that arrive later are met by what is already known.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import saved
from tidewatch.plans.streams import landing
from tidewatch.session import new_run_dir

BLANKS = r"[\x20\x09-\x0D]+"

# State on disk, without space set aside in advance for each of many small parts.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# A group with more than this share of all rows is joined by broadcast; there can be no more such groups than this.
LARGE_GROUPS = 20_000


def normalised(text: Column) -> Column:
    """A text with each stretch of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _keyed(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digest of each text, and its place in the order that decides which copy stays."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_metadata.file_name").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return docs.select(place.alias("place"), normalised(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))


def update_groups(spark: SparkSession, folder: str, table: str, state: str,
                  digest: Callable[[Column], Column] = sha256, batch_bytes: int = 64 << 30) -> DataFrame:
    """Read the table's files that ``state`` hasn't seen, and return what it then knows.

    One row per digest: ``digest``, ``first`` (the copy that stays) and ``n`` (copies).
    A job that stopped half way goes on from its last finished batch of files.
    """
    watched, names = landing(spark, folder, table)
    files = (spark.readStream.schema(spark.read.parquet(f"{folder}/{table}").schema)
             .option("pathGlobFilter", names).option("maxBytesPerTrigger", batch_bytes).parquet(watched))
    groups = _keyed(files, digest).groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
        return saved(spark.read.format("statestore").load(state).select(
            F.col("key.*"), F.col("value.*")).toDF("digest", "first", "n"), "text-groups")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _matched(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with their group's ``first`` and ``n``; one group may hold most of them."""
    large = groups.agg(F.sum("n")).first()[0] // LARGE_GROUPS
    common = rows.join(F.broadcast(groups.where(F.col("n") > large)), keys, "left")
    return common.where("n is not null").unionByName(
        common.where("n is null").drop("first", "n").join(groups.where(F.col("n") <= large), keys))


def exact_copies(spark: SparkSession, folder: str, table: str, state: str | None = None,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group of each document among those whose whole texts are equal.

    ``folder`` holds ``table``, a Parquet file or a folder of them with ``doc_id`` and
    ``text``; further columns are not read. Texts are equal if they are identical
    after replacing each stretch of blanks by one space; null counts as empty. Pass
    the same ``state`` folder again to add new files without reading old state anew.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text so normalised). The smallest
    ``doc_id`` stays, a null one only among its like; of repeated rows with that id the
    first in the files stays. An empty table gives no rows.

    Whoever shares a digest is compared byte by byte: the least and the greatest text
    of a digest must be the same. If they differ, its documents are grouped by text.
    """
    docs = spark.read.parquet(f"{folder}/{table}")
    groups = update_groups(spark, folder, table, state or new_run_dir(spark, "seen-texts"), digest)
    if groups.isEmpty():
        return spark.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, keep_id "
                                         f"{docs.schema['doc_id'].dataType.simpleString()}, group_size long, kept boolean, text_sha256 string")
    keyed = _keyed(docs, digest)
    clashes = saved(keyed.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
                    .where("least != greatest").select("digest"), "digest-clashes")
    rows = saved(keyed.select("place", "digest", F.sha2("text", 256).alias("text_sha256")), "text-digests")
    found = _matched(rows, groups, ["digest"])
    if not clashes.isEmpty():
        apart = saved(keyed.join(clashes, "digest", "left_semi").withColumn("text_sha256", F.sha2("text", 256)), "clashing-texts")
        texts = saved(apart.groupBy("text").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")), "clashing-groups")
        found = found.join(clashes, "digest", "left_anti").unionByName(_matched(apart, texts, ["text"]).drop("text"))
    return found.select("place.doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                        (F.col("place") == F.col("first")).alias("kept"), "text_sha256")
