"""Prepare a document table for training: filter, deduplicate, decontaminate and pack it.

Every stage takes (spark, docs, folder) and returns a DataFrame; `folder` holds the tables that a stage
needs besides the documents.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, language, near_duplicates, packing, repeated_passages
from fleetlens.llm.tables import stored

#: Texts this unlike every language's profile are in none of them.
LEAST_LANGUAGE_SCORE = 0.15


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the table has; those without a letter go."""
    found = language.identify_languages(docs.select("doc_id", "text"), language.learn_profiles(docs))
    kept = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return docs.join(found.where(kept).select("doc_id").distinct(), "doc_id", "left_semi")


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest doc_id."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return repeated_passages.without_repeats(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return packing.pack_sequences(docs)


STAGES = [
    ("known_language", known_language),
    ("first_of_near_duplicates", first_of_near_duplicates),
    ("without_repeated_passages", without_repeated_passages),
    ("without_benchmark_items", without_benchmark_items),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result; each stage's is written to the session's shared folder for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
