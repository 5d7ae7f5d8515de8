"""Alert jobs and named alert queries.

Named queries take ``(spark, tables_dir)``; jobs (``run_*``) also take
``as_of`` and output locations and write the next table versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimwright.functions.text import file_date
from claimwright.operators import alerts as A
from claimwright.plans.common import BUSINESS_DATE, Tables, out_path, table_exists, write_version
from claimwright.session import shared_dir
from claimwright.sources import inbox
from claimwright.sources.sinks import restore, snapshot, write_report_csv
from claimwright.sources.tables import ALERT_COLUMNS, SCHEMAS, conform, table_path

REPORT_OWNER = "intake east"
# Owner changes: (code, current owner, new owner, new note, new code)
OWNER_CHANGES = [
    ("277-A3:21", "Intake East", "Carrier Liaison", None, None),
    ("277-A7:0", "Intake West", "Recovery Desk", "A7:97 - patient eligibility not found", "277-A7:97"),
]
RELOAD_DAY = dt.date(2022, 1, 20)
CATCH_UP_COUNTS = ("inserted", "rebilled", "listed", "open_alerts")
# Layout of the alerts table after the schema change, new columns last
EVOLVED_ALERT_COLUMNS = [
    ("pm_sk", "bigint"), ("src_sk", "bigint"), ("cust_id", "int"), ("pat_acct", "string"),
    ("claim_num", "string"), ("claim_type", "string"), ("note", "string"), ("code", "string"),
    ("assigned", "string"), ("effective_date", "date"), ("processed", "boolean"),
    ("processed_at", "timestamp_ntz"), ("created_at", "timestamp_ntz"), ("charges", "decimal(18,2)"),
    ("patient_name", "string"), ("policy_number", "string"), ("insurance_name", "string"),
    ("vx_carrier_lob", "string"), ("work_comp_flag", "string"),
    ("vx_carrier_claim_number", "string"), ("vx_accident_state", "string"),
]


def day_feed(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """The parsed feed files of one day (first digit run of the file name)."""
    return inbox.parse_alert_feed(lines).filter(F.col("feed_date") == F.lit(as_of))


# ------------------------------------------------------------ named queries

def parse_alert_feed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inbox.parse_alert_feed(t.inbox_lines).select(
        "file_name", "line_no", "feed_date", "assigned", "pm_sk", "src_sk", "pat_acct", "note", "code")


def latest_bill(spark: SparkSession, base: str) -> DataFrame:
    return A.latest_bill(Tables(spark, base).billing)


def close_rebilled_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.close_rebilled(t.alerts, t.billing, flag="__closed").filter("__closed").select(*ALERT_COLUMNS)


def close_listed_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    ids = inbox.read_resolved_ids(t.inbox_lines)
    return A.close_listed(t.alerts, ids, billing=t.billing, flag="__closed").filter("__closed").select(*ALERT_COLUMNS)


def reassign_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.reassign_alerts(t.alerts, A.reassignment_changes(spark, OWNER_CHANGES))


def open_alert_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.open_alert_report(t.alerts, t.billing, REPORT_OWNER, BUSINESS_DATE)


def alert_status_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.alert_status_summary(Tables(spark, base).alerts, REPORT_OWNER)


def delete_alerts_loaded_on(spark: SparkSession, base: str) -> DataFrame:
    return A.delete_loaded_on(Tables(spark, base).alerts, RELOAD_DAY)


def evolved_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in EVOLVED_ALERT_COLUMNS])


def evolve_alerts_schema(spark: SparkSession, base: str) -> DataFrame:
    from claimwright.operators.relational import evolve_schema
    return evolve_schema(Tables(spark, base).alerts, evolved_schema())


def alerts_snapshot_restore(spark: SparkSession, base: str) -> DataFrame:
    """Back up the alerts table to its own location and read it back from there."""
    backup = shared_dir(spark, "alerts-backup")
    snapshot(Tables(spark, base).alerts, backup)
    return conform(restore(spark, backup), SCHEMAS["alerts"])


def alert_feed_replay(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.replay_feeds(inbox.parse_alert_feed(t.inbox_lines), t.billing, t.pre_billing)


def ingest_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.new_feed_alerts(t.alerts, day_feed(t.inbox_lines, BUSINESS_DATE), t.billing, BUSINESS_DATE)


def enrich_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.enrich_alerts(t.alerts, t.pre_billing, BUSINESS_DATE)


def bill_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.bill_history(t.billing, t.pre_billing, A.open_source_ids(t.alerts))


# ----------------------------------------------------------- next versions

def run_alert_load_removal(spark: SparkSession, input_dir: str, output_dir: str, day: dt.date) -> str:
    """Write the next alerts version without one day's load, so that the day can be ingested again."""
    return write_version(A.delete_loaded_on(Tables(spark, input_dir).alerts, day), table_path(output_dir, "alerts"))


def run_alert_feed_replay(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Write the alerts version that all stored feeds give."""
    return write_version(alert_feed_replay(spark, input_dir), table_path(output_dir, "alerts"))


# ----------------------------------------------------------------- intake

def alert_intake_plan(alerts: DataFrame, lines: DataFrame, billing: DataFrame, pre_billing: DataFrame,
                      as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """The day's feed into the alerts table: insert new alerts filled from
    bills, copy claim fields onto today's alerts, close those already
    rebilled.  Returns ``(next alerts version, inserted rows)``."""
    inserted = A.new_feed_alerts(alerts, day_feed(lines, as_of), billing, as_of)
    nxt = A.append_rows(alerts.select(*ALERT_COLUMNS), inserted)
    nxt = A.enrich_alerts(nxt, pre_billing, as_of)
    nxt = A.close_rebilled(nxt, billing)
    return nxt, inserted


def alert_intake(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    nxt, _ = alert_intake_plan(t.alerts, t.inbox_lines, t.billing, t.pre_billing, BUSINESS_DATE)
    return nxt


def run_alert_intake(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date = BUSINESS_DATE,
                     feed_path: str | None = None) -> dict:
    """Daily alert intake.

    Reads the stored tables from ``input_dir`` (and raw feed files from
    ``feed_path`` when given, else the stored ``inbox_lines``), backs up the
    current alerts version, writes the next version, writes the open-alert
    report as CSV and returns counts.  Rerunning the same feed inserts nothing
    because inserts are anti-joined against the current version.
    """
    t = Tables(spark, input_dir)
    lines = inbox.read_text_drop(spark, feed_path) if feed_path else t.inbox_lines
    snapshot(t.alerts, out_path(output_dir, "alerts_backup"))
    backup = restore(spark, out_path(output_dir, "alerts_backup"))
    backup = conform(backup, SCHEMAS["alerts"])
    nxt, inserted = alert_intake_plan(backup, lines, t.billing, t.pre_billing, as_of)
    inserted = inserted.cache()
    n_inserted = inserted.count()
    n_unbilled = inserted.filter(F.col("processed").isNull()).count()
    inserted.unpersist()
    write_version(nxt, table_path(output_dir, "alerts"))
    written = conform(spark.read.parquet(table_path(output_dir, "alerts")), SCHEMAS["alerts"])
    write_report_csv(A.open_alert_report(written, t.billing, REPORT_OWNER, as_of), out_path(output_dir, "open_alert_report"))
    return {"inserted": n_inserted, "inserted_without_bill": n_unbilled}


# ------------------------------------------------------------- resolution

def _resolution(alerts: DataFrame, billing: DataFrame, ids: DataFrame, as_of: dt.date) -> DataFrame:
    step1 = A.close_rebilled(alerts, billing, flag="__rebilled")
    cols = [*ALERT_COLUMNS, "__rebilled"]
    marked = ids.select("pm_sk").distinct().withColumn("__in_list", F.lit(True))
    j = step1.select(*cols).join(marked, "pm_sk", "left")
    cond = F.coalesce(F.col("processed") == F.lit(False), F.lit(False)) & F.col("__in_list").isNotNull()
    out = j.withColumns({
        "processed": F.when(cond, F.lit(True)).otherwise(F.col("processed")),
        "processed_at": F.when(cond, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("processed_at")),
        "__listed": cond,
    })
    return out.select(*ALERT_COLUMNS, "__rebilled", "__listed")


def alert_resolution(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return _resolution(t.alerts, t.billing, inbox.read_resolved_ids(t.inbox_lines), BUSINESS_DATE).select(*ALERT_COLUMNS)


def run_alert_resolution(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date = BUSINESS_DATE,
                         resolved_path: str | None = None) -> dict:
    """Close rebilled and listed alerts; write the next alerts version and
    return how many alerts each step closed."""
    t = Tables(spark, input_dir)
    lines = inbox.read_text_drop(spark, resolved_path) if resolved_path else t.inbox_lines
    res = _resolution(t.alerts, t.billing, inbox.read_resolved_ids(lines), as_of)
    write_version(res, out_path(output_dir, "alerts_flagged"))
    written = spark.read.parquet(out_path(output_dir, "alerts_flagged"))
    counts = written.agg(F.count_if("__rebilled").alias("rebilled"), F.count_if("__listed").alias("listed")).first()
    write_version(written.select(*ALERT_COLUMNS), table_path(output_dir, "alerts"))
    return {"closed_rebilled": counts["rebilled"], "closed_listed": counts["listed"]}


# --------------------------------------------------------------- catch-up

def catch_up_day(alerts: DataFrame, feed: DataFrame, listed: DataFrame, billing: DataFrame, day: dt.date) -> DataFrame:
    """The alerts table after one day's intake, rebilled and listed closings, as that day would have seen them.

    ``feed`` holds parsed feed rows with their ``feed_date``, ``listed`` the claims of resolved lists by ``day``.
    Only bills recorded until the day's end count.  The columns ``__inserted``, ``__rebilled`` and
    ``__listed`` mark the rows that each step changed."""
    known = billing.where(F.col("created_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz"))
    inserted = A.new_feed_alerts(alerts, feed.where(F.col("feed_date") == F.lit(day)), known, day).withColumn("__inserted", F.lit(True))
    table = alerts.select(*ALERT_COLUMNS, F.lit(False).alias("__inserted")).unionByName(inserted)
    return A.close_listed(A.close_rebilled(table, known, flag="__rebilled"), listed.where(F.col("day") == F.lit(day)), closed_at=day, flag="__listed")


def _catch_up_inputs(t: Tables, output_dir: str, days: Sequence[dt.date]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What all days read, prepared once: feed rows, listed claims, and the bills of claims that have or get an alert."""
    folder = out_path(output_dir, f"inputs-{uuid.uuid4().hex[:8]}")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return t.spark.read.parquet(write_version(df, out_path(folder, name), mode="error"))

    lines = t.inbox_lines.where(file_date("file_name").isin(list(days)))
    feed = stored(inbox.parse_alert_feed(lines), "feed")
    listed = stored(inbox.read_resolved_ids(lines, by_day=True), "listed")
    claims = t.alerts.select("pm_sk").union(feed.select("pm_sk")).distinct()
    bills = t.billing.select("pm_sk", *A.BILL_FIELDS, "created_at", "bill_sent_at", "src_sk").join(claims, "pm_sk", "left_semi")
    return feed, listed, stored(bills, "bills")


def run_alert_catch_up(spark: SparkSession, input_dir: str, output_dir: str, days: Sequence[dt.date]) -> DataFrame:
    """Run the alert cycle for several days in order, each on the version that the day before wrote.

    Every day's whole alerts table goes to a folder of its own.  ``finished_days`` records the folder
    and the day's counts once it is complete, and a later run goes on with the first day
    that isn't recorded; what a stopped run left of that day is never read.  The counts are
    observed while the table is written.  Returns ``day, inserted, rebilled, listed, open_alerts`` for these days."""
    t = Tables(spark, input_dir)
    record = out_path(output_dir, "finished_days")
    finished = {r.day: r.version for r in spark.read.parquet(record).select("day", "version").collect()} if table_exists(spark, record) else {}
    alerts, missing = t.alerts, sorted(set(days) - set(finished))
    inputs = _catch_up_inputs(t, output_dir, missing) if missing else ()
    for day in sorted(days):
        if day not in finished:
            seen, version = Observation(), f"{day}-{uuid.uuid4().hex[:8]}"
            counts = [F.count_if(c).alias(c.strip("_")) for c in ("__inserted", "__rebilled", "__listed")]
            after = catch_up_day(alerts, *inputs, day).observe(seen, *counts, F.count_if(~F.col("processed")).alias("open_alerts"))
            after.select(*ALERT_COLUMNS).write.parquet(out_path(output_dir, f"alerts/{version}"))
            row = spark.createDataFrame([(day, version, *(seen.get[c] for c in CATCH_UP_COUNTS))], f"day date, version string, {', '.join(f'{c} bigint' for c in CATCH_UP_COUNTS)}")
            row.coalesce(1).write.mode("append").parquet(record)
            finished[day] = version
        alerts = conform(spark.read.parquet(out_path(output_dir, f"alerts/{finished[day]}")), SCHEMAS["alerts"])
    return spark.read.parquet(record).where(F.col("day").isin(list(days))).select("day", *CATCH_UP_COUNTS)


def alert_catch_up(spark: SparkSession, base: str) -> DataFrame:
    """The ten days up to the business date, caught up in a fresh folder."""
    days = [BUSINESS_DATE - dt.timedelta(days=n) for n in range(10)]
    return run_alert_catch_up(spark, base, shared_dir(spark, "alert-catch-up"), days)
