"""One view of an account over all tables that mention it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# column -> its table and which of that table's rows count
COUNTS: Mapping[str, tuple[str, str]] = {
    "held": ("pending", "processed = false"), "rejected": ("rejected", "processed = false"), "accepted": ("accepted", "true"),
    "claims": ("pre_billing", "true"), "bills": ("billing", "true"), "open_alerts": ("alerts", "processed = false"),
    "invoices": ("invoices", "duplicate_payment = false"),
}


def account_status(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts, last bill date and paid amount of every account that any table holds.

    An account is a customer and the account text before its first ``/``.  Each
    table is reduced to its accounts before they are put together, so a busy
    account or a wide payload never travels."""
    columns = ["held", "rejected", "accepted", "claims", "bills", "last_billed", "open_alerts", "paid", "invoices"]

    def reduced(table: str, own: dict[str, Column]) -> DataFrame:
        rest = {c: F.lit(None).cast("date" if c == "last_billed" else "decimal(28,2)" if c == "paid" else "bigint") for c in columns if c not in own}
        rows = tables[table].where("pat_acct is not null").groupBy("cust_id", F.substring_index("pat_acct", "/", 1).alias("account"))
        return rows.agg(*(v.alias(c) for c, v in own.items())).withColumns(rest).select("cust_id", "account", *columns)

    parts = []
    for column, (table, counts) in COUNTS.items():
        own = {column: F.count_if(F.coalesce(F.expr(counts), F.lit(False)))}
        if table == "billing":
            own["last_billed"] = F.to_date(F.max("bill_sent_at"))
        parts.append(reduced(table, own))
    parts.append(reduced("payments", {"paid": F.sum(F.when(F.col("duplicate_payment") == F.lit(False), F.col("charges"))).cast("decimal(28,2)")}))
    merged = reduce(DataFrame.unionByName, parts).groupBy("cust_id", "account")
    return merged.agg(*(F.max(c).alias(c) if c == "last_billed" else F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)" if c == "paid" else "bigint").alias(c) for c in columns))
