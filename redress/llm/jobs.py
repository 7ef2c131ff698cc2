"""The corpus operators over the tables of a data folder, with their production settings.

Each function takes ``(spark, data_dir)``; the folder holds ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.llm import contamination, language, lines, mixing, near_duplicates, nearest, passages, quality
from redress.llm import personal_data as documents_pii


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those whose language is given."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame):
    """Weights learned from the quality labels of two thirds of the labelled documents."""
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    return quality.train(docs, labels, label="quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    weights = quality_model(spark, data_dir, docs)
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    scored = quality.score(docs.select("doc_id", "text", held_out.alias("held_out")), weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or place, already holds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and the share of it found."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, table(spark, data_dir, "benchmark"))
    found = found.select("doc_id", F.explode("items").alias("item"))
    return found.select("doc_id", "item.item_id", (F.col("item.shared") / F.col("item.size")).alias("containment"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Target weights that lift small sources: the square root of each source's size."""
    return docs.groupBy("source").agg(F.sqrt(F.count("*")).alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a stream that holds each source's target weight throughout."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, source_weights(docs))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly or wholly repeat an earlier one."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    return nearest.top_by_inner_product(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind and the place of each span."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = documents_pii.find_personal_data(docs, documents_pii.train(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
