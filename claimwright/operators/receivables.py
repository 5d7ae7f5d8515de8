"""What accounts still owe, and services that were billed on more than one claim."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.money import to_money
from claimwright.functions.text import account_of, strip_ws, yyyymmdd

# upper end of each age in days, with the name of its bucket; older bills are in the last one
AGE_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"))
OLDEST_BUCKET = "181+"
TOTAL = "decimal(28,2)"


def receivables_aging(billing: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Billed and paid amounts per client and age of an account's latest bill.

    A claim counts once, with its latest bill.  Payments marked as repeated don't count, and
    those of accounts without a bill have nothing to settle.  Open and overpaid amounts are
    kept apart, so that one account's credit never hides what another owes."""
    account = ["cust_id", "pat_acct"]
    latest = billing.where("bill_sent_at is not null").groupBy("pm_sk").agg(F.max(F.struct("bill_sent_at", "charges", "cust_id", "pat_acct")).alias("b"))
    billed = latest.select("b.*").where("pat_acct is not null").groupBy(*account).agg(
        F.coalesce(F.sum("charges"), F.lit(0)).cast(TOTAL).alias("billed"), F.to_date(F.max("bill_sent_at")).alias("last_bill"))
    paid = payments.where("duplicate_payment = false and pat_acct is not null").groupBy(*account).agg(F.sum("charges").alias("paid"))
    owed = billed.join(paid, account, "left").withColumn("paid", F.coalesce("paid", F.lit(0)).cast(TOTAL))
    age, bucket = F.datediff(F.lit(as_of), "last_bill"), F.lit(OLDEST_BUCKET)
    for days, name in reversed(AGE_BUCKETS):
        bucket = F.when(age <= days, name).otherwise(bucket)
    rest = F.col("billed") - F.col("paid")
    return owed.groupBy("cust_id", bucket.alias("bucket")).agg(
        F.count("*").alias("accounts"), F.sum("billed").cast(TOTAL).alias("billed"), F.sum("paid").cast(TOTAL).alias("paid"),
        F.sum(F.greatest(rest, F.lit(0))).cast(TOTAL).alias("open_amount"), F.sum(F.greatest(-rest, F.lit(0))).cast(TOTAL).alias("overpaid"))


def double_billed_services(pre_billing: DataFrame, billing: DataFrame) -> DataFrame:
    """Services (day and procedure) that stand on two or more claims of one account.

    Lines are taken out of the payload before anything is shuffled and reduced to one row per
    claim and service before claims meet, so a service repeated within one claim gives no row."""
    def value(key, field: str):
        return F.try_element_at("content", F.replace(key, F.lit("service_date"), F.lit(field)))

    dated = F.filter(F.map_keys("content"), lambda k: k.startswith("LX") & k.rlike(r"^LX\d{2,3}_service_date$"))
    lines = F.transform(dated, lambda k: F.struct(value(k, "service_date").alias("day"), value(k, "procedure_code").alias("code"), value(k, "charge").alias("charge")))
    claims = (pre_billing.where("pat_acct is not null").select("pm_sk", "cust_id", account_of("pat_acct").alias("account"), lines.alias("lines"))
              .join(billing.select("pm_sk", F.lit(1).alias("billed")).distinct(), "pm_sk", "left"))
    # an outer explode, because a plain one makes Spark take out the lines once more to drop claims without any
    services = claims.select("pm_sk", "cust_id", "account", "billed", F.explode_outer("lines").alias("l")).select(
        "pm_sk", "cust_id", "account", "billed", yyyymmdd("l.day").alias("service_date"), F.upper(strip_ws("l.code")).alias("procedure_code"),
        F.coalesce(to_money("l.charge"), F.lit(0)).alias("charge")).where("service_date is not null and procedure_code <> ''")
    service = ["cust_id", "account", "service_date", "procedure_code"]
    per_claim = services.groupBy(*service, "pm_sk").agg(F.count("*").alias("lines"), F.sum("charge").alias("charges"), F.max("billed").alias("billed"))
    return per_claim.groupBy(*service).agg(
        F.array_sort(F.collect_list("pm_sk")).alias("claims"), F.count("billed").alias("billed_claims"), F.sum("lines").alias("lines"),
        F.sum("charges").cast(TOTAL).alias("charges"), (F.sum("charges") - F.min_by("charges", "pm_sk")).cast(TOTAL).alias("repeated_charges"),
    ).where(F.size("claims") > 1)
