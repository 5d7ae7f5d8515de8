"""Claim preparation jobs: log parsing, cleaning, corrections, diagnosis
descriptions and the named claim queries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from claimwright.functions import payload as P
from claimwright.operators import cleaning as C
from claimwright.operators import history
from claimwright.operators.relational import change_set
from claimwright.sources.tables import table_path
from claimwright.plans.common import BUSINESS_DATE, Tables, out_path, write_version
from claimwright.plans.metrics import write_counted
from claimwright.sources import inbox

CHANGE_LOG_SCHEMA = "change_date date, pm_sk bigint, field string, value string, source string"


# ------------------------------------------------------------ named queries

def read_claim_lines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inbox.read_claim_lines(t.inbox_lines).select("file_name", "line_no", "valid", "pm_sk", "content")


def parse_name_corrections(spark: SparkSession, base: str) -> DataFrame:
    return inbox.parse_name_corrections(Tables(spark, base).inbox_lines).select("pm_sk", "last_name")


def parse_address_corrections(spark: SparkSession, base: str) -> DataFrame:
    return inbox.parse_address_corrections(Tables(spark, base).inbox_lines).select("pm_sk", "zip", "addr1", "city", "state")


def read_resolved_ids(spark: SparkSession, base: str) -> DataFrame:
    return inbox.read_resolved_ids(Tables(spark, base).inbox_lines)


def triage_loss_date(spark: SparkSession, base: str) -> DataFrame:
    return C.triage_loss_date(Tables(spark, base).pre_billing)


def expand_zip4(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.zip4_matches(t.pre_billing, t.address_ref)


def repair_tax_id(spark: SparkSession, base: str) -> DataFrame:
    return C.tax_id_repairs(Tables(spark, base).pre_billing)


def copy_loss_date_key(spark: SparkSession, base: str) -> DataFrame:
    return C.loss_date_copies(Tables(spark, base).pre_billing)


def diagnosis_fill(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.describe_diagnoses(C.diagnosis_scope(t.pre_billing), t.icd_codes)


def unknown_diagnoses(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.unknown_diagnoses(C.describe_diagnoses(C.diagnosis_scope(t.pre_billing), t.icd_codes))


def claim_change_set(spark: SparkSession, base: str) -> DataFrame:
    """Field changes the diagnosis fill would make, listed instead of applied."""
    t = Tables(spark, base)
    described = C.describe_diagnoses(C.diagnosis_scope(t.pre_billing), t.icd_codes)
    after = C.fill_diagnoses(t.pre_billing, described)
    return change_set(t.pre_billing, after, "pm_sk")


def normalize_claims(spark: SparkSession, base: str) -> DataFrame:
    return C.normalize_claims(Tables(spark, base).pre_billing).select("pm_sk", "content")


def correct_last_names(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    lines = inbox.read_claim_lines(t.inbox_lines).filter("valid")
    return C.correct_last_names(lines, inbox.parse_name_corrections(t.inbox_lines))


def divert_address_fixes(spark: SparkSession, base: str) -> DataFrame:
    return C.address_patches(inbox.parse_address_corrections(Tables(spark, base).inbox_lines))


# --------------------------------------------------------- claim cleaning

def claim_cleaning_plan(lines: DataFrame, address_ref: DataFrame) -> DataFrame:
    """Claim log lines to ``(file_name, line_no, pm_sk, outcome, content, ...)``.

    Quotes are deleted before parsing; an unparsable line, or one without a
    usable loss or service date, is a ``reject``.  Passing and clamped
    claims carry their normalized payload with zip+4 applied; the loss date
    of a clamped claim becomes the service date.
    """
    parsed = inbox.read_claim_lines(lines, strip_quotes=True)
    normalized = parsed.withColumn("content", C.normalize_payload("content")).withColumn("__parsed", F.col("content"))
    zipped = C.expand_zip4(normalized, address_ref)
    days = C.loss_days()
    outcome = F.when(~F.col("valid"), F.lit("reject")).otherwise(C.triage_outcome(days, invalid="reject"))
    staged = zipped.withColumns({"outcome": outcome, "__service": C.service_date_text()})
    final = F.when(F.col("outcome") == "reject", F.lit(None).cast("map<string,string>")).when(
        F.col("outcome") == "clamp", P.set_keys("content", {"vx_date_of_loss": F.col("__service")})).otherwise(F.col("content"))
    return staged.withColumn("content", final).select(
        "file_name", "line_no", "pm_sk", "outcome", "content", "line", "valid", "__parsed", "__service", "loaded_at")


def claim_cleaning(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return claim_cleaning_plan(t.inbox_lines, t.address_ref).select("file_name", "line_no", "pm_sk", "outcome", "content")


def cleaning_changes(cleaned: DataFrame, address_ref: DataFrame, as_of: dt.date) -> DataFrame:
    """Change-log rows of a cleaning run: zip+4, clamped loss dates, errors."""
    day = F.lit(as_of).cast("date")
    ok = cleaned.filter(F.col("outcome") != "reject")
    zips = C.zip4_matches(ok.withColumn("content", F.col("__parsed")), address_ref, ["file_name", "line_no"])
    zips = zips.join(ok.select("file_name", "line_no", "pm_sk"), ["file_name", "line_no"]).select(
        day.alias("change_date"), "pm_sk", F.concat(F.lit("content."), F.col("prefix"), F.lit("_zip")).alias("field"),
        F.col("new_zip").alias("value"), F.lit("zip4").alias("source"))
    clamps = ok.filter(F.col("outcome") == "clamp").select(
        day.alias("change_date"), "pm_sk", F.lit("content.vx_date_of_loss").alias("field"),
        F.col("__service").alias("value"), F.lit("clamp").alias("source"))
    errs = ok.filter(F.col("outcome") == "error")
    errors = errs.select(day.alias("change_date"), "pm_sk", F.lit("status").alias("field"), F.lit("E").alias("value"),
                         F.lit("error").alias("source")).unionByName(
        errs.select(day.alias("change_date"), "pm_sk", F.lit("note").alias("field"), F.lit(C.ERROR_NOTE).alias("value"),
                    F.lit("error").alias("source")))
    return zips.unionByName(clamps).unionByName(errors)


def _existing_log(spark: SparkSession, path: str, as_of: dt.date) -> DataFrame:
    try:
        return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(path).filter(F.col("change_date") == F.lit(as_of))
    except AnalysisException:
        return spark.createDataFrame([], CHANGE_LOG_SCHEMA)


def append_changes(spark: SparkSession, changes: DataFrame, log_path: str, as_of: dt.date) -> int:
    """Append changes not already in that day's change log; returns how many.

    The new rows are staged under the log's own folder before appending so
    that the append never reads the files it is writing."""
    cols = [c.split()[0] for c in CHANGE_LOG_SCHEMA.split(", ")]
    existing = _existing_log(spark, log_path, as_of)
    new = changes.select(*cols).distinct()
    same = [new[c].eqNullSafe(existing[c]) for c in cols]
    fresh = new.join(existing, same, "left_anti")
    staged = os.path.join(os.path.dirname(log_path.rstrip("/")), f"_staged_{os.path.basename(log_path.rstrip('/'))}_{as_of:%Y%m%d}")
    fresh.write.mode("overwrite").parquet(staged)
    new_rows = spark.read.parquet(staged)
    n = new_rows.count()
    if n:
        new_rows.write.mode("append").partitionBy("change_date").parquet(log_path)
    return n


def run_claim_cleaning(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date = BUSINESS_DATE,
                       lines_path: str | None = None) -> dict:
    """Clean claim log files: write passing claims as JSON lines per customer
    and day, append the day's new changes to the change log, and quarantine
    rejected lines with a reason."""
    t = Tables(spark, input_dir)
    lines = inbox.read_text_drop(spark, lines_path) if lines_path else t.inbox_lines
    cleaned = claim_cleaning_plan(lines, t.address_ref)
    staged_path = out_path(output_dir, f"_cleaned_{as_of:%Y%m%d}")
    outcome = F.col("outcome")
    rules = {"reject": (F.lit(True), outcome == "reject")} | {o: (outcome != "reject", outcome == o) for o in ("clamp", "error", "pass")}
    counts = write_counted(cleaned, staged_path, rules)
    cleaned = spark.read.parquet(staged_path)
    passing = cleaned.filter(F.col("outcome") == "pass").withColumns({
        "cust_id": P.get("content", "cust_id"), "day": F.lit(as_of.isoformat())})
    (passing.select("cust_id", "day", F.to_json("content").alias("value")).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("cust_id", "day")
     .text(out_path(output_dir, "clean_claims")))
    reason = F.when(~F.col("valid"), F.lit("unparsable JSON")).otherwise(F.lit("missing or invalid loss or service date"))
    rejects = cleaned.filter(F.col("outcome") == "reject").select("file_name", "line_no", "line", reason.alias("reason"))
    rejects.write.mode("overwrite").parquet(out_path(output_dir, f"quarantine/claims_{as_of:%Y%m%d}"))
    n_changes = append_changes(spark, cleaning_changes(cleaned, t.address_ref, as_of), out_path(output_dir, "change_log"), as_of)
    return {"outcomes": {o: n["changed"] for o, n in counts.items() if n["changed"]}, "changes_appended": n_changes, "rules": counts}


# ------------------------------------------------------ claim corrections

def claim_corrections_plan(lines: DataFrame) -> DataFrame:
    """Claim lines with last-name fixes applied, marked ``withheld`` when the
    claim has an address fix (its patch goes to the change log instead)."""
    claims = inbox.read_claim_lines(lines).filter("valid")
    names = inbox.parse_name_corrections(lines).select(F.col("id").alias("__nid"), F.col("last_name").alias("__new"))
    addrs = inbox.parse_address_corrections(lines).select(F.col("id").alias("__aid"))
    vx = P.get(claims["content"], "vx_pm_sk")
    j = claims.join(names, vx == F.col("__nid"), "left").join(addrs, vx == F.col("__aid"), "left")
    content = F.when(F.col("__nid").isNotNull(),
                     P.set_keys("content", {"vx_carrier_insured_last_name": F.col("__new")})).otherwise(F.col("content"))
    outcome = F.when(F.col("__aid").isNotNull(), F.lit("withheld")).otherwise(F.lit("kept"))
    return j.select("file_name", "line_no", "pm_sk", outcome.alias("outcome"), content.alias("content"))


def claim_corrections(spark: SparkSession, base: str) -> DataFrame:
    return claim_corrections_plan(Tables(spark, base).inbox_lines)


def run_claim_corrections(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date = BUSINESS_DATE,
                          lines_path: str | None = None) -> dict:
    """Apply the correction log: write kept claims as JSON lines and append
    the address patches not already in the day's change log."""
    t = Tables(spark, input_dir)
    lines = inbox.read_text_drop(spark, lines_path) if lines_path else t.inbox_lines
    out = claim_corrections_plan(lines)
    kept = out.filter(F.col("outcome") == "kept").withColumn("day", F.lit(as_of.isoformat()))
    (kept.select("day", F.to_json("content").alias("value")).write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy("day").text(out_path(output_dir, "corrected_claims")))
    patches = C.address_patches(inbox.parse_address_corrections(lines))
    changes = patches.select(
        F.lit(as_of).cast("date").alias("change_date"), "pm_sk", F.explode("patch").alias("k", "value")).select(
        "change_date", "pm_sk", F.concat(F.lit("content."), F.col("k")).alias("field"), "value",
        F.lit("address_fix").alias("source"))
    n = append_changes(spark, changes, out_path(output_dir, "change_log"), as_of)
    return {"patches_appended": n}


# ---------------------------------------------------------- diagnosis fill

def run_diagnosis_fill(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date = BUSINESS_DATE) -> dict:
    """Write the next pre_billing version with diagnosis descriptions merged in
    and a report of in-scope claims whose codes are all unknown."""
    t = Tables(spark, input_dir)
    described = C.describe_diagnoses(C.diagnosis_scope(t.pre_billing), t.icd_codes)
    staged = out_path(output_dir, f"_diagnoses_{as_of:%Y%m%d}")
    described.write.mode("overwrite").parquet(staged)
    described = spark.read.parquet(staged)
    C.fill_diagnoses(t.pre_billing, described).write.mode("overwrite").parquet(table_path(output_dir, "pre_billing"))
    C.unknown_diagnoses(described).write.mode("overwrite").parquet(out_path(output_dir, "unknown_diagnoses"))
    row = described.agg(F.count_if("matched").alias("m"), F.count_if(~F.col("matched")).alias("u")).first()
    return {"described": row["m"], "unknown": row["u"]}


def run_loss_date_copy(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Write the next pre_billing version in which the listed claims have their first service date as loss date."""
    claims = Tables(spark, input_dir).pre_billing
    patches = C.loss_date_copies(claims).select("pm_sk", P.build({"vx_date_of_loss": P.get("content", "vx_date_of_loss")}).alias("patch"))
    return write_version(C.apply_patches(claims, patches), table_path(output_dir, "pre_billing"))


def claim_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every state of every claim's payload under all stored correction logs."""
    t = Tables(spark, base)
    return history.claim_versions(t.pre_billing, t.inbox_lines)


def run_claim_versions(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Write the claim versions as a table, from which ``claims_on_day`` rebuilds any day."""
    return write_version(claim_versions(spark, input_dir), table_path(output_dir, "claim_versions"))


def claims_on_day(spark: SparkSession, input_dir: str, versions_dir: str, day: dt.date) -> DataFrame:
    """The claims table as it stood at the end of ``day``, from the written versions."""
    return history.claims_on(Tables(spark, input_dir).pre_billing, spark.read.parquet(table_path(versions_dir, "claim_versions")), day)
