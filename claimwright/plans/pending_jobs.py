"""Held-bill jobs: worklist, repairs, hold summary and flag sync."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.operators import accounts
from claimwright.operators import pending as H
from claimwright.sources.tables import table_path
from claimwright.plans.common import BUSINESS_DATE, Tables, out_path
from claimwright.plans.metrics import write_counted


def _open(df: DataFrame) -> DataFrame:
    return df.filter(F.coalesce(F.col("processed") == F.lit(False), F.lit(False)))


# ------------------------------------------------------------ named queries

def account_status(spark: SparkSession, base: str) -> DataFrame:
    """Where every account stands over all tables that mention it."""
    t = Tables(spark, base)
    return accounts.account_status({n: getattr(t, n) for n in (
        "pending", "rejected", "accepted", "pre_billing", "billing", "alerts", "payments", "invoices")})


def pending_worklist(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.worklist(t.pending, t.accepted, t.rejected, BUSINESS_DATE).select(*H.WORKLIST_COLUMNS)


def _worklist_with_hold(t: Tables) -> DataFrame:
    return H.worklist(t.pending, t.accepted, t.rejected, BUSINESS_DATE)


def worklist_view(spark: SparkSession, base: str) -> DataFrame:
    return H.worklist_view(_worklist_with_hold(Tables(spark, base)), BUSINESS_DATE)


def facility_xref(spark: SparkSession, base: str) -> DataFrame:
    return H.facility_xref(_worklist_with_hold(Tables(spark, base)))


def hold_summary(spark: SparkSession, base: str) -> DataFrame:
    return H.hold_summary(_worklist_with_hold(Tables(spark, base)))


def hold_summary_approx(spark: SparkSession, base: str) -> DataFrame:
    return H.hold_summary_approx(Tables(spark, base).pending)


def repair_city_state(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.city_state_repairs(_open(t.pending), t.address_ref)


def reconcile_charges(spark: SparkSession, base: str) -> DataFrame:
    r = H.charge_repairs(_open(Tables(spark, base).pending))
    return r.select("id", "action", "line_sum", P.merge("content", F.col("patch")).alias("content"))


def resolve_facility_name(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.facility_name_repairs(_open(t.pending), t.registry).select("id", "facility_npi", "incoming", "new_facility")


def trim_zip5(spark: SparkSession, base: str) -> DataFrame:
    return H.zip_trims(_open(Tables(spark, base).pending))


def close_pending_accepted(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.close_accepted(t.pending, t.accepted, BUSINESS_DATE)


def close_pending_rejected(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.close_rejected_same_reason(t.pending, t.accepted, t.rejected, BUSINESS_DATE)


def close_rejected_accepted(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.close_accepted(t.rejected, t.accepted, BUSINESS_DATE)


def flag_sync(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.flag_sync(t.pending, t.rejected, t.accepted, BUSINESS_DATE)


# ------------------------------------------------------------ repair cycle

def pending_repair_plan(wl: DataFrame, address_ref: DataFrame, registry: DataFrame) -> DataFrame:
    """The worklist with all repairs merged into its payload:
    ``(id, cust_id, pat_acct, repairs, content)`` for every worklist bill."""
    patches = H.repair_patches(wl, address_ref, registry)
    j = wl.join(patches, "id", "left")
    return j.select("id", "cust_id", "pat_acct",
                    F.array_join(F.coalesce(F.col("repairs"), F.array().cast("array<string>")), ",").alias("repairs"),
                    P.merge("content", F.col("patch")).alias("content"))


def pending_repair(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pending_repair_plan(_worklist_with_hold(t), t.address_ref, t.registry)


def run_pending_repair(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date = BUSINESS_DATE) -> dict:
    """Materialize the worklist as a scratch table, repair it in one pass,
    learn canonical facility names and write the hold summary."""
    t = Tables(spark, input_dir)
    scratch = out_path(output_dir, "worklist")
    H.worklist(t.pending, t.accepted, t.rejected, as_of).write.mode("overwrite").parquet(scratch)
    wl = spark.read.parquet(scratch)
    xref = H.facility_xref(wl)
    resolved = H.facility_name_repairs(wl, t.registry)
    H.learn_facility_names(xref, resolved).write.mode("overwrite").parquet(out_path(output_dir, "facility_xref"))
    repaired = pending_repair_plan(wl, t.address_ref, t.registry)
    done = F.split("repairs", ",")
    rules = {"any repair": (F.lit(True), F.col("repairs") != "")} | {r: (F.lit(True), F.array_contains(done, r)) for r in H.REPAIRS}
    counts = write_counted(repaired, out_path(output_dir, "worklist_repaired"), rules)
    fixed = spark.read.parquet(out_path(output_dir, "worklist_repaired"))
    summary = H.hold_summary(fixed)
    summary.write.mode("overwrite").parquet(out_path(output_dir, "hold_summary"))
    bills = counts["any repair"]
    return {"worklist": bills["seen"], "changed": bills["changed"], "remaining": bills["remaining"], "rules": counts}


def run_flag_sync(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date = BUSINESS_DATE,
                  dry_run: bool = False) -> dict:
    """Close held and rejected bills whose accounts were accepted or rejected.
    In dry-run mode only the list of changes is written."""
    t = Tables(spark, input_dir)
    changes = H.flag_sync(t.pending, t.rejected, t.accepted, as_of)
    changes.write.mode("overwrite").parquet(out_path(output_dir, "flag_changes"))
    written = spark.read.parquet(out_path(output_dir, "flag_changes"))
    if not dry_run:
        H.apply_closures(t.pending, written.filter(F.col("source") == "pending")).write.mode("overwrite").parquet(
            table_path(output_dir, "pending"))
        H.apply_closures(t.rejected, written.filter(F.col("source") == "rejected")).write.mode("overwrite").parquet(
            table_path(output_dir, "rejected"))
    return {r["rule"]: r["count"] for r in written.groupBy("rule").count().collect()}


def held_bill_cycle_plan(t: Tables, as_of: dt.date) -> DataFrame:
    """Next ``pending`` version of the daily cycle: worklist repairs merged
    into the payload, then accepted/rejected accounts closed."""
    wl = H.worklist(t.pending, t.accepted, t.rejected, as_of)
    patches = H.repair_patches(wl, t.address_ref, t.registry).select("id", "patch")
    closures = H.flag_sync(t.pending, t.rejected, t.accepted, as_of).filter(F.col("source") == "pending").groupBy(
        "id").agg(F.max("processed_at").alias("__at"))
    # repairs and closures are combined by id first, so pending is joined once
    changes = patches.join(closures, "id", "full_outer")
    j = t.pending.join(changes, "id", "left")
    hit = F.col("__at").isNotNull()
    return j.withColumns({
        "content": P.merge("content", F.col("patch")),
        "processed": F.when(hit, F.lit(True)).otherwise(F.col("processed")),
        "processed_at": F.when(hit, F.col("__at")).otherwise(F.col("processed_at")),
    }).select(*t.pending.columns)


def held_bill_cycle(spark: SparkSession, base: str) -> DataFrame:
    return held_bill_cycle_plan(Tables(spark, base), BUSINESS_DATE)
