"""Corpus jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm import bpe, embeddings, exact_copies, language, lines, mixing, ngram_join, personal, quality, secrets
from civicmart.sources.tables import load


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the prose policy."""
    rows = quality.ledger(load(spark, tables_dir, "documents").select("doc_id", "text"))
    base_failed = ~quality.passes("base-1")
    return rows.select(
        "doc_id",
        *[F.col(m) for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"),
        quality.passes("prose-1").alias("kept"),
        "failed_rules",
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's e-mail addresses, IP addresses, card and phone numbers, and further spans."""
    return personal.digest(personal.find(load(spark, tables_dir, "documents").select("doc_id", "text")))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's password assignments, access keys, hexadecimal secrets and key material."""
    return secrets.digest(load(spark, tables_dir, "documents").select("doc_id", "text"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's share in the training mix, and when training meets it."""
    mixed = mixing.mix(load(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    first = F.get("positions", F.lit(0))
    return (
        mixed.select("doc_id", "size", "source_size", "target", "taken", "source", first.alias("position"))
        .repartitionByRange("position", "doc_id")
        .sortWithinPartitions("position", "doc_id")
    )


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near-duplicate texts."""
    return ngram_join.similar_documents(load(spark, tables_dir, "documents"))


def round_trip_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, and hashes of its token ids and of the text decoded from them."""
    return bpe.digest(load(spark, tables_dir, "documents").select("doc_id", "text"))


def link_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's links and component among the embeddings of its label."""
    return embeddings.near_duplicates(load(spark, tables_dir, "embeddings"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the labelled documents not held out."""
    found = language.identify(load(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier line exactly or nearly."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.deduplicate(docs).select("doc_id", "n_lines", "n_removed", "text")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, the document of it that stays, and a hash of its text."""
    docs = load(spark, tables_dir, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    found = exact_copies.find(docs, also=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
