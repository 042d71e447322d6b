"""The operators applied, with production settings, to whole stored tables.

Every job takes a SparkSession and the folder of the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import byte_bpe, fingerprints, line_dedup, main_text, mixing, near_dedup, packing, quality_model
from ticketlens.llm import quality_rules, repeated_bytes, resampling, token_counts, whitening
from ticketlens.llm.rows import ROW_KEY, saved


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is also found elsewhere, and the digest of the rest."""
    documents = repeated_bytes.remove_repeated_bytes(read(spark, tables, "documents"))
    return documents.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes, tokens and over-limit flag of every document, to size a training run and find oversized texts."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(documents, tokenizer("piece_bpe_32k.model")).drop("text")


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge_documents(read(spark, tables, "documents"), read(spark, tables, "labels"))


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(documents, tokenizer("byte_bpe_multi_50k.tiktoken"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dedup.with_groups(read(spark, tables, "documents"))


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, with their likeness."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.compare_with_edits(read(spark, tables, "documents"), parts)


def remove_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the line runs that an earlier one has, and how many lines it lost."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, tables, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages, main_text.train(pages)).select("page_id", "url", "text", "n_chars")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that a mix of all sources at weights 1, 2 and 3 takes, with their slots and shards."""
    return mixing.draw_words(read(spark, tables, "documents")).drop("source", *ROW_KEY)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from fitting, to measure the model."""
    documents, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    machine = quality_model.train(documents, labels.where(~held_out))
    scored = quality_model.with_scores(documents.select("doc_id", "text"), machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four strongest whitened components of every embedding, with what shows that the whitening is sound."""
    return whitening.describe_components(read(spark, tables, "embeddings"), "vec_id")


def rank_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much every document's wording is like the benchmark's, and the tenth drawn for being so."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    return resampling.rank_by_importance(documents, read(spark, tables, "benchmark")).drop(*ROW_KEY)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 1024."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(documents, tokenizer("byte_bpe_50k.tiktoken"))
    return packing.with_sequences(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
