"""Routing jobs and queries: fax tiers, electronic payer rules, fax reports.

Rules come from the carrier table and from the lists of the ``lookups`` table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.operators import routing as R
from claimwright.operators.cleaning import repair_tax_id
from claimwright.operators.relational import change_set, reduce_latest, upsert
from claimwright.plans.common import BUSINESS_DATE, Tables, out_path
from claimwright.plans.metrics import write_counted
from claimwright.sources.tables import SCHEMAS, table_path

REPORT_CARRIER = "GRANITE"
# has a fax for nearly every state, and its rules come before those of other carriers
NATIONAL_CARRIER = "GRANITE"


def _entries(t: Tables, kind: str) -> DataFrame:
    return t.lookups.where(F.col("kind") == kind)


def _tiers_1_2(t: Tables) -> DataFrame:
    return R.carrier_fax_rules(t.carriers)


def _state_rules(t: Tables) -> DataFrame:
    return R.state_fax_rules(_entries(t, "state_fax"), NATIONAL_CARRIER)


def _prefix_rules(t: Tables) -> DataFrame:
    return R.prefix_fax_rules(_entries(t, "prefix_fax"))


# ------------------------------------------------------------ named queries

def fax_by_carrier(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    rules = _tiers_1_2(t).filter(F.col("tier") == 1)
    w = R.first_match(R.fax_candidates(t.pre_billing), rules)
    return w.select("pm_sk", "carrier", F.col("target").alias("send_fax_number"))


def fax_by_party(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    rules = _tiers_1_2(t).filter(F.col("tier") == 2)
    w = R.first_match(R.fax_candidates(t.pre_billing), rules)
    return w.select("pm_sk", "carrier", F.col("target").alias("send_fax_number"))


def fax_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Faxes by carrier and insured state, current state key before the legacy key."""
    t = Tables(spark, base)
    w = R.first_match(R.fax_candidates(t.pre_billing), _state_rules(t))
    return w.select("pm_sk", "carrier", F.col("rule_key").alias("state_key"), F.col("rule_value").alias("state"),
                    F.col("target").alias("send_fax_number"))


def fax_by_claim_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Faxes by carrier and claim-number prefix."""
    t = Tables(spark, base)
    w = R.first_match(R.fax_candidates(t.pre_billing), _prefix_rules(t))
    return w.select("pm_sk", "carrier", "claim_prefix", F.col("target").alias("send_fax_number"))


def fax_rules(t: Tables) -> DataFrame:
    """All tiers: carrier (1), party (2), state (3-5), claim-number prefix (11)."""
    return _tiers_1_2(t).unionByName(_state_rules(t)).unionByName(_prefix_rules(t))


def fax_fill_plan(t: Tables, with_tier: bool = False) -> DataFrame:
    """Next pre_billing version after the fax tiers and the tax-id repair."""
    winners = R.first_match(R.fax_candidates(t.pre_billing), fax_rules(t))
    return repair_tax_id(R.apply_fax(t.pre_billing, winners, with_tier))


def fax_fill(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    nxt = fax_fill_plan(t)
    return nxt.select("pm_sk", "status", "data_modified", P.get("content", "send_fax_number").alias("send_fax_number"),
                      P.get("content", "billing_provider_taxid").alias("billing_provider_taxid"))


def assign_edi_payer(spark: SparkSession, base: str) -> DataFrame:
    """Payer ids on professional WC claims; the last entry that fits the carrier wins."""
    t = Tables(spark, base)
    return R.assign_edi_payer(t.pre_billing, R.payer_rules(_entries(t, "edi_payer")))


def reroute_to_fax(spark: SparkSession, base: str) -> DataFrame:
    """Claims with open alerts re-sent by fax: the electronic payer id is
    dropped and the fax comes from the last matching re-send rule."""
    t = Tables(spark, base)
    open_ids = t.alerts.filter(F.col("processed") == F.lit(False)).select("pm_sk").distinct()
    scope = t.pre_billing.join(open_ids, "pm_sk", "left_semi")
    rule = R.last_resend_rule(scope, t.resend_rules)
    return scope.join(rule, "pm_sk").select("pm_sk", "rule_no", F.col("fax").alias("send_fax_number"), P.set_keys(
        P.drop_keys("content", ["edi_payer_id"]), {"send_fax_number": F.col("fax")}).alias("content"))


def fax_history(spark: SparkSession, base: str) -> DataFrame:
    return R.fax_history(Tables(spark, base).billing, REPORT_CARRIER)


def fax_usage_approx(spark: SparkSession, base: str) -> DataFrame:
    return R.fax_usage_approx(Tables(spark, base).billing)


def faxed_claims(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.faxed_claims(t.pre_billing, t.billing, REPORT_CARRIER)


def party_comparison(spark: SparkSession, base: str) -> DataFrame:
    return R.party_comparison(Tables(spark, base).pre_billing)


def state_fax_upsert(spark: SparkSession, base: str) -> DataFrame:
    """One carrier's fax per state after newer numbers were entered; of several for a state the last entry counts."""
    t = Tables(spark, base)
    cols = [f.name for f in SCHEMAS["state_fax"].fields]
    stored, newer = (_entries(t, kind).where(F.col("carrier") == NATIONAL_CARRIER).select("entry_no", *cols) for kind in ("state_fax", "state_fax_change"))
    return upsert(stored.select(*cols), reduce_latest(newer, ["state"], ["entry_no"]).select(*cols), ["state"])


def run_fax_fill(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date = BUSINESS_DATE,
                 dry_run: bool = False) -> dict:
    """Route claims through the fax tiers and repair tax ids; in dry-run mode
    write only the list of field changes.  A tier sees the open claims that no earlier one routed."""
    t = Tables(spark, input_dir)
    if dry_run:
        change_set(t.pre_billing, fax_fill_plan(t), "pm_sk").write.mode("overwrite").parquet(out_path(output_dir, "fax_changes"))
        return {"changes": spark.read.parquet(out_path(output_dir, "fax_changes")).count()}
    tier = F.col("tier")
    waiting = tier.isNotNull() | R.open_for_fax()
    rules = {f"tier {n}": (waiting & F.coalesce(tier >= n, F.lit(True)), F.coalesce(tier == n, F.lit(False))) for n in R.FAX_TIERS}
    counts = write_counted(fax_fill_plan(t, with_tier=True), table_path(output_dir, "pre_billing"), rules, drop=("tier",))
    return {"routed": sum(n["changed"] for n in counts.values()), "rules": counts}
