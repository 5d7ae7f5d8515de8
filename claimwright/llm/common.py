"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.session import shared_dir


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the id and the whole text (null: empty), so that no other column can clash or be read."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def fold_is(doc_id: Column, fold: int, folds: int = 5) -> Column:
    """Whether the CRC-32 of the id written as text falls into this fold (false for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step that is read more than once to the shared folder and read it back.

    This cuts lineage, so a lost executor costs no earlier step again."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
