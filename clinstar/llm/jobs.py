"""The operators of this package applied to whole tables, with the parameters used in production.

Each job takes ``(spark, source_dir)``; ``source_dir`` holds ``<table>.parquet`` for the tables
``documents``, ``labels``, ``embeddings`` and ``pages``.  Tokenizer files come from ``tokenizers``, by
default the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.llm import (
    class_model,
    embedding_duplicates,
    language_spans,
    packing,
    piece_encoding,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    similarity_join,
    url_templates,
)

SHARDS = 40
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int, fold: int) -> Column:
    """Whether a document is in one of ``folds`` folds by its id; a document without id is in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def embedding_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, and which vector of each group to keep."""
    return embedding_duplicates.near_duplicates(_table(spark, source_dir, "embeddings"), 0.98)


def packed_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens."""
    documents = _table(spark, source_dir, "documents")
    return packing.pack(packing.tokenized_pieces(documents, _tokenizer(tokenizers, "word_bpe_49k.json")))


def encoded_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding them gives its text back."""
    model = _tokenizer(tokenizers, "piece_bpe_32k.model")
    encoded = piece_encoding.encode(_table(spark, source_dir, "documents").select("doc_id", "text"), model)
    restored = F.col("decoded").eqNullSafe(F.col("text"))
    return piece_encoding.decode(encoded, model).select("doc_id", "ids", F.size("ids").alias("n_ids"), restored.alias("restored"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents in 40 shards of even row counts; equal texts and near copies share a shard wherever they fit."""
    text = F.coalesce("text", F.lit(""))
    documents = sharding.with_links(_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        "links",
    )
    placed = sharding.even_shards(documents, ["size", "text_hash"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's rule measures and verdict."""
    return quality_rules.judge(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's main language and its spans, learnt from four fifths of the documents."""
    documents = _table(spark, source_dir, "documents").withColumn("held_out", _fold(5, 0))
    return language_spans.label(documents, language_spans.train(documents.where("not held_out")))


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similarity_join.similar_documents(_table(spark, source_dir, "documents"), words=3, similarity=0.9)


def document_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log10 probability by a class-based model, learnt from six sevenths of them."""
    documents = _table(spark, source_dir, "documents").withColumn("held_out", _fold(7, 2))
    return class_model.score(documents, class_model.train(documents.where("not held_out")))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score, learnt from the labels of two thirds of them."""
    documents = _table(spark, source_dir, "documents").withColumn("held_out", _fold(3, 1))
    return quality_classifier.quality_scores(documents, _table(spark, source_dir, "labels"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by listed rules or path templates learnt from the pages' text."""
    return url_templates.judge(_table(spark, source_dir, "pages"), URL_RULES, url_templates.is_junk(F.col("html")))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of one with a smaller id, and a digest of the rest."""
    cut = repeated_passages.remove_repeats(_table(spark, source_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
