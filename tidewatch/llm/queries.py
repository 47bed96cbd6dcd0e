"""Corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (
    exact_copies,
    line_runs,
    mixing,
    near_documents,
    near_vectors,
    nearest,
    packing,
    passages,
    ranked_search,
    sharding,
    tokens,
    toxicity,
)
from tidewatch.session import ship_package


def _table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet").select(*columns)


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document under a lower-case word vocabulary, and whether it exceeds 2,048."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return tokens.count_tokens(docs, _vocabulary("word_bpe_49k.json")).drop("text")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of each document, or of its pieces, in training sequences of 2,048 tokens."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, _vocabulary("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix weighted 5 : 2 : 1 by source takes from each document."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text", "source")
    return mixing.mix_sources(docs).drop("text", "source")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of each document in 24 shards of near equal bytes, equal texts together."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return sharding.assign_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the line runs that an earlier document or line already has."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return line_runs.drop_repeated_lines(docs)


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 or more words from earlier documents."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return passages.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that learns from two thirds of the labels."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    ship_package(spark)
    model = toxicity.train(docs, _table(spark, base_dir, "labels", "doc_id", "toxic"))
    return (docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                        toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of each document among those that share four fifths of their word pairs."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return near_documents.near_duplicates(docs, words=2).drop("_text", "_group")


def near_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of each embedding among those of its label with a cosine of 0.93 or more."""
    return near_vectors.near_vectors(_table(spark, base_dir, "embeddings", "vec_id", "embedding", "label")).drop(
        "embedding", "label")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    rows = _table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return nearest.nearest_vectors(rows, F.col("vec_id") % 50 == 0)


def exact_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of each document among those with equal texts, and which one stays."""
    return exact_copies.exact_copies(spark, base_dir, "documents.parquet")


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return ranked_search.rank_documents(docs, _table(spark, base_dir, "benchmark", "item_id", "text"))
