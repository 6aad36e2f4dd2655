"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and gets what the stage before it kept.  All but the last
return rows of ``documents`` with all columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from clinstar.llm import packing, quality_classifier, quality_rules, similarity_join
from clinstar.sources.shared import shared_folder


def follow_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep.  Packing has a use for short texts, so one word is enough."""
    return quality_rules.good_documents(docs, least_words=1)


def follow_quality_classifier(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from ``labels``, takes for good."""
    return quality_classifier.good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return similarity_join.one_of_each(docs, words=5, similarity=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenized_pieces(docs, tokenizer))


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", follow_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table in the cluster's shared folder."""
    folder = f"{shared_folder(spark)}/clinstar/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
