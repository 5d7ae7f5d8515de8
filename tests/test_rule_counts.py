"""Counts taken while a job writes equal those of its written output."""

import tempfile

from pyspark.sql import functions as F

from claimwright.plans import pending_jobs, review_jobs, routing_jobs
from claimwright.plans.common import Tables
from claimwright.plans.metrics import write_counted


def test_counts_of_a_written_table(spark):
    out = tempfile.mkdtemp(prefix="claimwright-test-") + "/t"
    rows, i = spark.range(10).withColumn("helper", F.col("id") % 2), F.col("id")
    rules = {"low": (i < 6, i < 2), "odd": (F.lit(True), F.col("helper") == 1)}
    counts = write_counted(rows, out, rules, drop=("helper",))
    assert counts == {"low": dict(seen=6, changed=2, remaining=4), "odd": dict(seen=10, changed=5, remaining=5)}
    assert spark.read.parquet(out).columns == ["id"] and spark.read.parquet(out).count() == 10
    assert write_counted(rows.where("id < 0"), out, rules, drop=("helper",))["odd"] == dict(seen=0, changed=0, remaining=0)


def test_each_rule_of_the_jobs_is_counted(spark, sf001):
    got = {(r.job, r.rule): tuple(r)[2:] for r in review_jobs.run_metrics(spark, sf001).collect()}
    assert all(seen == changed + left for seen, changed, left in got.values())
    t = Tables(spark, sf001)
    winners = routing_jobs.R.first_match(routing_jobs.R.fax_candidates(t.pre_billing), routing_jobs.fax_rules(t)).where("target is not null")
    tiers = {r.tier: r["count"] for r in winners.groupBy("tier").count().collect()}
    left = routing_jobs.R.fax_candidates(t.pre_billing).count()
    for tier in routing_jobs.R.FAX_TIERS:
        assert got["fax_fill", f"tier {tier}"][:2] == (left, tiers.pop(tier, 0))
        left = got["fax_fill", f"tier {tier}"][2]
    assert not tiers
    repairs = pending_jobs.pending_repair(spark, sf001).select(F.explode(F.split("repairs", ",")).alias("r")).where("r <> ''").groupBy("r").count().collect()
    assert repairs and all(got["pending_repair", r.r][1] == r["count"] for r in repairs)
