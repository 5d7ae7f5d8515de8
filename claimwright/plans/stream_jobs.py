"""Named streaming queries: each runs its stream over everything available
(``availableNow``), with outputs and checkpoints in a fresh folder under the
shared checkpoint location, and returns the final result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimwright.plans.common import Tables
from claimwright.session import shared_dir
from claimwright.sources.tables import table_path
from claimwright.streaming import streams as S


def claim_lines_stream(spark: SparkSession, base: str) -> DataFrame:
    work = shared_dir(spark, "claim-lines-stream")
    src = S.table_stream(spark, table_path(base, "inbox_lines"), "inbox_lines").filter("file_name LIKE 'claims\\_%'")
    S.run_to_end(S.start_claim_lines(src, os.path.join(work, "out"), os.path.join(work, "checkpoint")))
    return S.claim_line_outcomes(spark, os.path.join(work, "out"))


def alert_feed_stream(spark: SparkSession, base: str) -> DataFrame:
    work = shared_dir(spark, "alert-feed-stream")
    src = S.table_stream(spark, table_path(base, "inbox_lines"), "inbox_lines").filter("file_name LIKE 'alerts\\_%'")
    S.run_to_end(S.start_alert_feed(src, os.path.join(work, "out"), os.path.join(work, "checkpoint")))
    return S.distinct_feed_alerts(spark, os.path.join(work, "out"))


def rebilled_alerts_stream(spark: SparkSession, base: str) -> DataFrame:
    work = shared_dir(spark, "rebilled-alerts-stream")
    alerts = Tables(spark, base).alerts
    src = S.table_stream(spark, table_path(base, "billing"), "billing")
    S.run_to_end(S.start_rebilled(src, alerts, os.path.join(work, "out"), os.path.join(work, "checkpoint")))
    return S.rebilled_closures(spark, alerts, os.path.join(work, "out"))
