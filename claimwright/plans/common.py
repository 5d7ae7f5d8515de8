"""Shared pieces of the jobs: the business date, table loading, writers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from claimwright.session import shared_dir
from claimwright.sources.tables import read_table

# Business date of the stored tables; jobs take it as ``as_of`` instead of
# reading the clock so that reruns give the same result.
BUSINESS_DATE = dt.date(2022, 1, 21)


class Tables:
    """Lazy access to the stored tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]


def write_version(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write one table version as Parquet to its own location."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def keep(df: DataFrame) -> DataFrame:
    """Write a step that is read more than once to the shared folder and read it back, which cuts its lineage."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, shared_dir(df.sparkSession, "step"), "error"))


def out_path(output_dir: str, name: str) -> str:
    return os.path.join(output_dir, name)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``.

    Only a missing or empty folder counts as none.  Any other error is raised, so that a
    job never mistakes a file system that fails for a moment for a first run."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
