"""Daily claim preparation: the correction log, cleaning, diagnosis
descriptions and fax routing applied in sequence to the claims being
prepared, producing the next ``pre_billing`` version."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.operators import cleaning as C
from claimwright.operators import routing as R
from claimwright.operators.relational import change_set
from claimwright.sources.tables import table_path
from claimwright.plans.common import BUSINESS_DATE, Tables, out_path
from claimwright.plans.routing_jobs import fax_rules
from claimwright.session import shared_dir
from claimwright.sources import inbox


def apply_corrections(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Insured last-name fixes and address patches of the correction log,
    matched on the claim id."""
    names = inbox.parse_name_corrections(lines).select(
        "pm_sk", P.build({"vx_carrier_insured_last_name": F.col("last_name")}).alias("__n"))
    addrs = C.address_patches(inbox.parse_address_corrections(lines)).select("pm_sk", F.col("patch").alias("__a"))
    j = claims.join(names, "pm_sk", "left").join(addrs, "pm_sk", "left")
    j = j.withColumn("content", P.merge("content", F.col("__n")))
    return j.withColumn("content", P.merge("content", F.col("__a"))).select(*claims.columns)


def daily_claim_prep_plan(t: Tables, as_of: dt.date, cut: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The preparation steps in order.  ``cut(df, stage)`` materializes a
    stage (a reliable checkpoint or a written table) so that later steps,
    which join a stage with values derived from it, do not recompute the
    whole chain."""
    claims = apply_corrections(t.pre_billing, t.inbox_lines)
    claims = C.normalize_claims(claims)
    claims = C.expand_zip4(claims, t.address_ref)
    claims = cut(C.apply_triage(claims), "cleaned")
    # descriptions and routing both read the cleaned stage: routing looks only
    # at fields the description step does not change
    described = C.describe_diagnoses(C.diagnosis_scope(claims), t.icd_codes).filter("matched")
    winners = R.first_match(R.fax_candidates(claims), fax_rules(t))
    # both results are keyed by claim and hold small columns: combine them
    # first so the claims (with their payloads) are joined only once
    combined = described.select("pm_sk", "dx_code_desc").join(
        winners.select("pm_sk", F.col("target").alias("__fax")), "pm_sk", "full_outer")
    j = claims.join(combined, "pm_sk", "left")
    routed = F.col("__fax").isNotNull()
    j = j.withColumns({
        "content": F.when(F.col("dx_code_desc").isNotNull() | routed, P.set_present(
            "content", {"dx_code_desc": F.col("dx_code_desc"), "send_fax_number": F.col("__fax")})).otherwise(F.col("content")),
        "data_modified": F.when(routed, F.lit(True)).otherwise(F.col("data_modified")),
    })
    return C.repair_tax_id(j.select(*claims.columns))


def stage_writer(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """A ``cut`` that writes each stage as a table under ``folder`` and reads it back."""
    def cut(df: DataFrame, stage: str) -> DataFrame:
        path = f"{folder}/_stage_{stage}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return cut


def daily_claim_prep(spark: SparkSession, base: str) -> DataFrame:
    cut = stage_writer(spark, shared_dir(spark, "daily-claim-prep"))
    nxt = daily_claim_prep_plan(Tables(spark, base), BUSINESS_DATE, cut)
    return nxt.select("pm_sk", "status", "note", "data_modified", "content")


def run_daily_claim_prep(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date = BUSINESS_DATE) -> dict:
    """Write the next pre_billing version and the field changes it made."""
    t = Tables(spark, input_dir)
    cut = stage_writer(spark, output_dir)
    target = table_path(output_dir, "pre_billing")
    daily_claim_prep_plan(t, as_of, cut).write.mode("overwrite").parquet(target)
    nxt = spark.read.parquet(target)
    changes = change_set(t.pre_billing, nxt, "pm_sk")
    changes.write.mode("overwrite").parquet(out_path(output_dir, "pre_billing_changes"))
    by_field = spark.read.parquet(out_path(output_dir, "pre_billing_changes")).groupBy("field").count()
    return {r["field"]: r["count"] for r in by_field.collect()}
