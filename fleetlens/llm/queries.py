"""Queries that apply the operators to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    decontamination,
    language,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    token_matrices,
    toxicity,
    vector_search,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates, at a similarity of 0.8 over five-word shingles."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model; a seventh of them is held out from learning."""
    held_out = (language.text_crc() % 7 == 2).alias("held_out")
    return language_model.score_documents(table(spark, folder, "documents").select("doc_id", "text", held_out))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of them is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", (language.text_crc() % 3 == 1).alias("held_out"), "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(docs, labels, learn="not held_out")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", (language.text_crc() % 5 == 0).alias("held_out"), "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.learn_toxicity(docs.where("not held_out"), labels)
    return toxicity.score_toxicity(docs, model).drop("text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated_documents(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; profiles are learned from the documents that are not held out."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (language.text_crc() % 5 == 0).alias("held_out")
    )
    profiles = language.learn_profiles(docs.where("not held_out"))
    return language.identify_languages(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens."""
    return packing.pack_sequences(table(spark, folder, "documents"))


def document_token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed token-id rows with segment lengths and positions."""
    return token_matrices.token_matrices(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by inner product, to each vector whose id is divisible by 50."""
    vectors = vector_search.quantised_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k_by_inner_product(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the plain forms, a digest of their places, and all places."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).drop("text")
    plain = F.filter("spans", lambda span: span["plain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    places = F.sha2(personal_data.listed(plain), 256).alias("base_sha256")
    return found.select("doc_id", *counts, places, personal_data.listed(F.col("spans")).alias("spans"))
