"""From raw documents to token ids: filter by quality, drop repeats, mix the sources, encode.

Each stage takes what the one before it kept, as a table with the columns of
``documents``; the last one returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import byte_bpe, line_dedup, mixing, near_dedup, quality_model
from ticketlens.llm.jobs import read, tokenizer
from ticketlens.llm.rows import shared_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, accepts."""
    machine = quality_model.train(docs, read(spark, tables, "labels"))
    return quality_model.with_scores(docs, machine).where("predicted = 1").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the line runs that an earlier one has; those with nothing left go."""
    cut = line_dedup.remove_repeated_lines(docs).where(r"n_removed = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each_group(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The sources in their target shares: some documents more than once, some cut or left out."""
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, their number, and whether they decode to the very same text."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    both = byte_bpe.with_decoded_bytes(byte_bpe.with_token_ids(docs, ranks), ranks)
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", intact.alias("intact"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read back by the next."""
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
