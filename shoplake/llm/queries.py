"""Queries that run the operators over whole tables: (spark, folder of Parquet tables) -> rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (collocations, decontaminate, licences, mixing, neighbours, packing,
                          quality, repeats, simhash, toxicity, url_filter)
from shoplake.llm.text import read_table, saved

URL_RULES = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow")]


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, with its fingerprint in hexadecimal."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that are part of a benchmark phrase of ten words."""
    found = decontaminate.find_phrases(read_table(spark, data_dir, "documents"),
                                       read_table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        F.col("d_doc_id").alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document to be toxic, and to be toxic junk; toxic from 0.5 on."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", "toxic", F.expr("toxic = 1 and quality = 0").alias("toxic_junk"))
    found = toxicity.toxicity(read_table(spark, data_dir, "documents"), labels,
                              ["toxic", "toxic_junk"])
    return found.select("doc_id", F.col("toxic").alias("toxic_score"),
                        F.col("toxic_junk").alias("toxic_junk_score"),
                        (F.col("toxic") >= 0.5).alias("toxic"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by cosine."""
    vectors = neighbours.usable(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("id % 50 = 0"), count=5)


KEEP_FROM = 0.3  # quality score from which a document counts as good


def training_labels(labels: DataFrame) -> DataFrame:
    """Quality labels of the documents that aren't held out for testing."""
    return labels.where("crc32(cast(doc_id as string)) % 5 != 0").select(
        "doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from training."""
    scores = quality.quality_scores(read_table(spark, data_dir, "documents"),
                                    training_labels(read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", F.expr("crc32(cast(doc_id as string)) % 5 = 0").alias("held_out"),
                         "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its bytes in repeated strings of 400 bytes."""
    return repeats.digests(repeats.with_repeats(read_table(spark, data_dir, "documents"), 400))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document states."""
    return licences.licences(read_table(spark, data_dir, "documents"))


def by_turns(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, 2, 3 and so on."""
    return {s: 1.0 + i % 3 for i, s in enumerate(sources)}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document, so that the sources come near their targets."""
    return mixing.mix(read_table(spark, data_dir, "documents"), by_turns).select(
        "doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the model."""
    return url_filter.judge(read_table(spark, data_dir, "pages"), url_filter.default_model(spark),
                            URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), vocabulary, 2048)
    checked = saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(checked, 2048).select("doc_id", "piece", "start", "length", "ids_crc32",
                                              "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = collocations.collocations(read_table(spark, data_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
