"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, with the
columns of ``documents``; the last one adds how many words to take from each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import decontaminate, mixing, quality, repeats, simhash
from shoplake.llm.queries import KEEP_FROM, by_turns, training_labels
from shoplake.llm.text import read_table, saved, without_spans


def _counted(docs: DataFrame) -> DataFrame:
    """With the number of characters that is left."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) \
        if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Where texts share a doc_id, all of them stay if one is good. A NULL doc_id always stays.
    """
    scores = quality.quality_scores(docs, training_labels(read_table(spark, sf_dir, "labels")))
    bad = (scores.groupBy("doc_id").agg(F.max("score").alias("score"))
           .where(F.col("score") < KEEP_FROM).select("doc_id"))
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of near-duplicates.

    Texts that share a doc_id are told apart; rows that repeat a doc_id and its text count as one
    document. A NULL doc_id always stays.
    """
    version = F.xxhash64("text")
    found = simhash.near_duplicates(docs.withColumn("_version", version), keep=["_version"])
    own = F.struct("doc_id", "_version")
    first = found.groupBy("component_id").agg(F.min(F.when(F.col("doc_id").isNotNull(), own))
                                              .alias("first"))
    others = (found.where("doc_id is not null").join(first, "component_id").where(own != F.col("first"))
              .select(F.col("doc_id").alias("_doc"), "_version").distinct())
    return (docs.join(others, (docs["doc_id"] == F.col("_doc")) & (version == F.col("_version")),
                      "left_anti")
            .dropDuplicates(["doc_id", "text"]).select(*docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out the strings of 50 words and more, or of 400 bytes, that occur more than once."""
    strings = saved(repeats.with_repeats(docs, 400).withColumnRenamed("repeats", "_strings"),
                    "strings")
    found = repeats.with_repeated_words(strings, 50).withColumn(
        "_strings", F.concat("_strings", "repeats"))
    return _counted(without_spans(found, docs.columns, spans="_strings"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out the phrases of the benchmark."""
    return _counted(decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix takes; ``taken`` is the number of words, with repeats.

    Texts that share a doc_id are told apart. Equal rows all take what the least of them takes.
    """
    key = F.struct("doc_id", F.xxhash64("text"))
    mixed = mixing.mix(docs.withColumn("doc_id", key), by_turns)
    taken = (mixed.groupBy(F.col("doc_id").alias("_key")).agg(F.min("taken").alias("_taken"))
             .where("_taken > 0"))
    return docs.join(taken, key == F.col("_key")).select(
        *[c for c in docs.columns if c != "taken"], F.col("_taken").alias("taken"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("repeats", without_repeats),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
