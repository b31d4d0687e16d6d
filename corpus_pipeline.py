"""Prepare a corpus for training: from the ``documents`` table to packed sequences.

Each stage takes (spark, docs, folder) and returns the rows that go on. ``run`` writes the rows of
every stage as Parquet in the shared checkpoint folder and starts the next one from those files,
so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.llm.common import saved, table
from turnstile.llm.decontamination import decontaminate
from turnstile.llm.packing import pack_documents
from turnstile.llm.quality_rules import keep_quality
from turnstile.llm.secrets import mask_secrets
from turnstile.llm.simhash import keep_one_of_each


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passages of the ``benchmark`` table."""
    return decontaminate(docs, table(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
