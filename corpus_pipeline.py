"""From raw documents to packed training sequences.

Toxic texts go, near copies are reduced to one, credentials are blanked out,
sources are brought to their target weights, and what is left is packed. Every
stage reads the stored result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.llm.mixing import mix_sources
from playlens.llm.packing import pack_documents
from playlens.llm.secrets import redact_secrets
from playlens.llm.similarity import drop_near_duplicates
from playlens.llm.store import saved
from playlens.llm.toxicity import drop_toxic


def clean_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return redact_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out until sources have their target weights."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", clean_language),
    ("near duplicates", distinct_texts),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
