"""Incremental jobs as Structured Streaming queries.

Sources are Parquet folders read as file streams (new files are new data).
Each micro-batch is processed with ``foreachBatch`` and written under
``batch_id=N`` of its output folder with overwrite, so a batch replayed
after a stop replaces its own output instead of adding to it; together with
the checkpoint this makes every output exactly-once.  Final results are
reduced from the per-batch outputs with ordinary aggregates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimwright.operators import alerts as A
from claimwright.operators.cleaning import loss_days, triage_outcome
from claimwright.sources import inbox
from claimwright.sources.tables import ALERT_COLUMNS, SCHEMAS
from claimwright.sources.sinks import write_claim_lines


def table_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream a stored table, a file or a folder of part files, with the declared schema of ``name``."""
    either = f"{path[:-1]}[{path[-1]}]"  # file streams take a single file only as a pattern's match
    return spark.readStream.schema(SCHEMAS[name]).parquet(either)


def _batch_path(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={batch_id}")


def run_to_end(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ------------------------------------------------------------ claim lines

def triage_claim_lines(lines: DataFrame) -> DataFrame:
    """Candidate claim lines with their loss-date outcome (reject when
    unparsable or when a date is missing or invalid)."""
    parsed = inbox.read_claim_lines(lines)
    outcome = F.when(~F.col("valid"), F.lit("reject")).otherwise(triage_outcome(loss_days(), invalid="reject"))
    return parsed.withColumn("outcome", outcome)


def start_claim_lines(source: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Triage claim log lines as they land; write outcomes and passing claims."""
    def batch(df: DataFrame, batch_id: int) -> None:
        t = triage_claim_lines(df).persist()
        t.select("file_name", "line_no", "pm_sk", "outcome").write.mode("overwrite").parquet(
            _batch_path(os.path.join(out_dir, "outcomes"), batch_id))
        write_claim_lines(t.filter(F.col("outcome") == "pass"), _batch_path(os.path.join(out_dir, "pass_claims"), batch_id),
                          mode="overwrite")
        t.unpersist()
    w = source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def claim_line_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "outcomes")).select("file_name", "line_no", "pm_sk", "outcome")


# ------------------------------------------------------------- alert feed

def start_alert_feed(source: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the lines of feed files as they land.

    A file's lines may land in several batches, so owners, which a header line
    names for those below it, are resolved over all batches."""
    def batch(df: DataFrame, batch_id: int) -> None:
        inbox.files_of(df, "alerts_").write.mode("overwrite").parquet(_batch_path(os.path.join(out_dir, "feed_lines"), batch_id))
    w = source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def distinct_feed_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alert key over all batches, from its earliest occurrence."""
    lines = spark.read.schema(SCHEMAS["inbox_lines"]).parquet(os.path.join(out_dir, "feed_lines"))
    return inbox.first_occurrences(inbox.parse_alert_feed(lines)).withColumnRenamed("feed_date", "first_feed_date").select(
        *inbox.ALERT_KEY, "assigned", "first_feed_date")


# --------------------------------------------------------- rebilled alerts

def start_rebilled(billing_stream: DataFrame, alerts: DataFrame, out_dir: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Record each batch's latest bill time per claim and the alerts it closes.

    The latest time over all batches is taken when the result is read, so no
    state is kept between them."""
    open_alerts = alerts.filter(F.col("processed") == F.lit(False))

    def batch(df: DataFrame, batch_id: int) -> None:
        latest = df.groupBy("pm_sk").agg(F.max("created_at").alias("latest_created_at"))
        latest.write.mode("overwrite").parquet(_batch_path(os.path.join(out_dir, "latest"), batch_id))
        changed = latest.select("pm_sk", F.to_date("latest_created_at").alias("bill_date"))
        closing = open_alerts.join(changed, "pm_sk").filter(F.col("effective_date") <= F.col("bill_date"))
        closing.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(
            _batch_path(os.path.join(out_dir, "closing"), batch_id))
    w = billing_stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def rebilled_closures(spark: SparkSession, alerts: DataFrame, out_dir: str) -> DataFrame:
    """Closed alert rows over the whole stream, dated by the latest bill seen."""
    latest = spark.read.parquet(os.path.join(out_dir, "latest")).groupBy("pm_sk").agg(
        F.max("latest_created_at").alias("created_at"))
    bills = latest.select("pm_sk", "created_at")
    return A.close_rebilled(alerts, bills, flag="__closed").filter("__closed").select(*ALERT_COLUMNS)
