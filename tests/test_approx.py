"""Approximate distinct counts stay within 5% of the exact counts."""

from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.functions.text import normalized_fax
from claimwright.plans.common import Tables
from claimwright.plans.registry import NAMED_QUERIES


def within(est: int, exact: int, tol: float = 0.05) -> bool:
    return abs(est - exact) <= tol * max(exact, 1)


def test_hold_summary_approx(spark, sf001):
    t = Tables(spark, sf001)
    exact = {r.holding_flag: (r.accounts, r.records) for r in
             t.pending.filter(F.col("processed") == F.lit(False)).groupBy(
                 P.get("content", "holding_flag").alias("holding_flag")).agg(
                 F.count_distinct("cust_id", "pat_acct").alias("accounts"), F.count(F.lit(1)).alias("records")).collect()}
    got = {r.holding_flag: (r.accounts, r.records) for r in NAMED_QUERIES["hold_summary_approx"](spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (acc, rec) in got.items():
        assert rec == exact[k][1] and within(acc, exact[k][0])


def test_fax_usage_approx(spark, sf001):
    t = Tables(spark, sf001)
    b = t.billing.filter(F.coalesce(F.col("fax"), F.lit("")) != "")
    exact = {r.fax: (r.uses, r.claims) for r in b.groupBy(normalized_fax("fax").alias("fax")).agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("pm_sk").alias("claims")).collect()}
    got = {r.fax: (r.uses, r.claims) for r in NAMED_QUERIES["fax_usage_approx"](spark, sf001).collect()}
    assert set(got) == set(exact)
    ok = sum(1 for k, (u, c) in got.items() if u == exact[k][0] and within(c, exact[k][1]))
    assert ok >= 0.95 * len(got)
