"""Named queries for people who review carriers, payloads, patients and open work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimwright.operators import backlog, outcomes, patients, profile, receivables, similar
from claimwright.plans import claim_jobs, pending_jobs, routing_jobs
from claimwright.plans.common import BUSINESS_DATE, Tables, keep
from claimwright.session import shared_dir

FIRST_DAY = dt.date(2019, 1, 1)


def delivery_outcomes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return outcomes.delivery_outcomes(t.billing, t.alerts, t.payments)


def payload_profile(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return profile.payload_profile({"pre_billing": t.pre_billing, "pending": t.pending, "rejected": t.rejected})


def similar_carriers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return similar.similar_carriers(t.pre_billing, t.billing, t.carriers)


def suggest_addresses(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return similar.suggest_addresses(t.pre_billing, t.address_ref)


def paid_contact_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return outcomes.paid_contact_report(t.billing, t.payments, t.invoices, t.pre_billing)


def receivables_aging(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.receivables_aging(t.billing, t.payments, BUSINESS_DATE)


def double_billed_services(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.double_billed_services(t.pre_billing, t.billing)


def backlog_by_day(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return backlog.backlog_by_day({"pending": t.pending, "rejected": t.rejected, "alerts": t.alerts}, FIRST_DAY, BUSINESS_DATE)


def patient_index(spark: SparkSession, base: str) -> DataFrame:
    return patients.patient_index(Tables(spark, base).pre_billing, keep)


def run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """One row per job and rule: ``job, rule, seen, changed, remaining``, from a run of each job into a fresh folder."""
    jobs = {"claim_cleaning": claim_jobs.run_claim_cleaning, "pending_repair": pending_jobs.run_pending_repair, "fax_fill": routing_jobs.run_fax_fill}
    out = shared_dir(spark, "run-metrics")
    rows = [(job, rule, n["seen"], n["changed"], n["remaining"]) for job, run in jobs.items() for rule, n in run(spark, base, f"{out}/{job}")["rules"].items()]
    return spark.createDataFrame(rows, "job string, rule string, seen bigint, changed bigint, remaining bigint")
