"""Profiles of payload keys over tables that carry a payload."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def payload_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and payload key: how often it is present, null or blank, its distinct values and first and last day.

    Rows are first counted by key and value, then by key.  A key that every row has is thereby
    dealt by its values and no task holds all of them, while the distinct counts stay exact."""
    entries = reduce(DataFrame.unionByName, (
        df.select(F.lit(name).alias("source"), F.to_date("created_at").alias("day"), F.explode("content").alias("key", "value")) for name, df in tables.items()))
    values = entries.groupBy("source", "key", "value").agg(F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"))
    blank = F.col("value").rlike(r"^\s*$")
    return values.groupBy("source", "key").agg(
        F.sum("n").alias("present"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"), F.count("value").alias("distinct_values"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
