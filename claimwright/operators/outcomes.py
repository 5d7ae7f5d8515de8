"""What became of bills: the alerts and payments that followed them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.functions.text import collapse_ws, digits_only, empty_to_null, format_fax, strip_ws


def latest_before(events: DataFrame, bills: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, day, bill_sent_at``: for each day with events, the time of the latest bill sent on or before it.

    Events have a ``day``, bills a ``bill_sent_at``.  Both sides are first reduced to one row per
    key and day, so a window holds the days of an account and never its rows, however busy it is.
    Events before the first bill, or with a null key or day, give no row."""
    known = " and ".join(f"{k} is not null" for k in keys)
    event_days = events.where(f"{known} and day is not null").select(*keys, "day").distinct()
    bill_days = bills.where(known).groupBy(*keys, F.to_date("bill_sent_at").alias("day")).agg(F.max("bill_sent_at").alias("sent"))
    both = event_days.withColumn("sent", F.lit(None).cast("timestamp_ntz")).withColumn("event", F.lit(True)).unionByName(bill_days.withColumn("event", F.lit(False)))
    until_now = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("bill_sent_at", F.max("sent").over(until_now)).where("event and bill_sent_at is not null").select(*keys, "day", "bill_sent_at")


def delivery_outcomes(billing: DataFrame, alerts: DataFrame, payments: DataFrame) -> DataFrame:
    """Bills per carrier and sending method, how many led to an alert or a payment, and the mean days to the first payment.

    An alert follows the latest bill of its claim, a payment that of its account; bills sent at
    the same time share what follows.  Repeated rows count once, and unpaid or repeated payments not at all."""
    bills = (billing.where("bill_sent_at is not null")
             .select("pm_sk", "cust_id", "pat_acct", "bill_sent_at", collapse_ws(F.upper("insurance_name")).alias("carrier"), F.lower(strip_ws("sending_method")).alias("method"))
             .distinct())
    alerted = (latest_before(alerts.select("pm_sk", F.col("effective_date").alias("day")), billing.where("bill_sent_at is not null"), ["pm_sk"])
               .select("pm_sk", "bill_sent_at").distinct().withColumn("alerted", F.lit(True)))
    paid = latest_before(payments.where("duplicate_payment = false and charges > 0").select("cust_id", "pat_acct", F.col("trans_date").alias("day")),
                         billing.where("bill_sent_at is not null"), ["cust_id", "pat_acct"])
    paid = paid.groupBy("cust_id", "pat_acct", "bill_sent_at").agg(F.min("day").alias("paid_on"))
    followed = bills.join(alerted, ["pm_sk", "bill_sent_at"], "left").join(paid, ["cust_id", "pat_acct", "bill_sent_at"], "left")
    return followed.groupBy("carrier", "method").agg(
        F.count("*").alias("bills"), F.count("alerted").alias("alerted"), F.count("paid_on").alias("paid"),
        F.avg(F.datediff("paid_on", F.to_date("bill_sent_at"))).alias("days_to_pay"))


def paid_contact_report(billing: DataFrame, payments: DataFrame, invoices: DataFrame, pre_billing: DataFrame,
                        excluded: Sequence[str] = ("AUTO (PERSONAL)", "AUTO (COMMERCIAL)")) -> DataFrame:
    """Delivery routes whose bills were paid and invoiced, one row for each route.

    A route is a line of business, party, carrier, sending method, payer id and fax; bills sent
    electronically have no fax, and a route needs a payer id or a fax.  Payments and invoices are
    reduced to one row per account before they meet the bills, so they don't multiply each other:
    ``paid`` and ``payments`` are totals over the route's accounts.  An account whose bills
    took several routes counts for each.  Lines of business in ``excluded`` or without a name are left out."""
    account = ["cust_id", "pat_acct"]
    paid = (payments.where("duplicate_payment = false and charges <> 0").distinct().groupBy(*account)
            .agg(F.sum("charges").alias("paid"), F.count("*").alias("payments"), F.max("trans_date").alias("last_paid")))
    invoiced = invoices.where("duplicate_payment = false and invoiced_at is not null").groupBy(*account).agg(F.to_date(F.max("invoiced_at")).alias("last_invoiced"))
    claims = pre_billing.select(*account, P.get("content", "vx_carrier_lob").alias("carrier_lob"), P.get("content", "vx_claim_type").alias("party"),
                                empty_to_null(P.get("content", "edi_payer_id")).alias("edi_payer_id")).where(~F.col("carrier_lob").isin(list(excluded))).distinct()
    method = F.lower(strip_ws("sending_method"))
    fax = F.when(F.coalesce(method != "edi", F.lit(True)) & (digits_only("fax") != ""), format_fax(digits_only("fax")))
    sent = (billing.select(*account, "pm_sk", "bill_sent_at", "insurance_name", method.alias("sending_method"), fax.alias("fax")).distinct()
            .groupBy(*account, "insurance_name", "sending_method", "fax").agg(F.count("*").alias("bills"), F.min("bill_sent_at").alias("first"), F.max("bill_sent_at").alias("last")))
    routes = sent.join(claims, account).where("edi_payer_id is not null or fax is not null").join(paid, account).join(invoiced, account)
    return routes.groupBy("carrier_lob", "party", "insurance_name", "sending_method", "edi_payer_id", "fax").agg(
        F.count("*").alias("accounts"), F.sum("bills").alias("bills"), F.to_date(F.min("first")).alias("first_billed"), F.to_date(F.max("last")).alias("last_billed"),
        F.sum("payments").alias("payments"), F.sum("paid").cast("decimal(28,2)").alias("paid"), F.max("last_paid").alias("last_paid"), F.max("last_invoiced").alias("last_invoiced"))
