"""Writers: JSON lines per cohort and day, CSV reports, table versions and
backups.  Every writer targets its own location; nothing rewrites a path that
is being read in the same job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_claim_lines(df: DataFrame, path: str, by: Sequence[str] = (), content: str = "content", mode: str = "append") -> None:
    """One JSON document per line (the payload map), in folders per ``by`` values."""
    out = df.select(*by, F.to_json(F.col(content)).alias("value"))
    w = out.write.mode(mode)
    if by:
        w = w.partitionBy(*by)
    w.text(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, standard quoting, NULL written as an empty field."""
    (df.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", "\"\"")
     .option("quoteAll", False).option("escape", '"').csv(path))


def snapshot(df: DataFrame, path: str) -> str:
    """Copy a table to a backup location (Parquet keeps types, NULLs and repeats)."""
    df.write.mode("overwrite").parquet(path)
    return path


def restore(spark: SparkSession, path: str) -> DataFrame:
    """Read a table back from its backup location only."""
    return spark.read.parquet(path)
