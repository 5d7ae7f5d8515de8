"""Prepare a training corpus: filter, deduplicate, decontaminate, mask and pack documents.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwright.llm.common import read, store
from claimwright.llm.decontaminate import drop_contaminated
from claimwright.llm.packing import pack
from claimwright.llm.quality import drop_low_quality, fit_quality
from claimwright.llm.secret_scan import mask_secrets
from claimwright.llm.simhash import drop_near_duplicates


def keep_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return drop_low_quality(docs, fit_quality(docs, read(spark, tables, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, read(spark, tables, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return mask_secrets(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents, packed into windows of 2,048 tokens."""
    return pack(docs, window=2048)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("secret masking", hide_secrets),
    ("window packing", pack_windows),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
