"""End-to-end jobs: written versions, reruns that add nothing, dry runs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimwright.plans import alert_jobs, claim_jobs, pending_jobs, prep_jobs, routing_jobs
from claimwright.plans.common import Tables, table_exists
from claimwright.sources.tables import SCHEMAS, conform

AS_OF = dt.date(2022, 1, 21)


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="claimwright-test-")


def test_alert_intake_rerun_inserts_nothing(spark, sf001):
    out1, out2 = fresh_dir(), fresh_dir()
    m1 = alert_jobs.run_alert_intake(spark, sf001, out1, AS_OF)
    assert m1["inserted"] > 0
    written = conform(spark.read.parquet(f"{out1}/alerts.parquet"), SCHEMAS["alerts"])
    assert written.count() == Tables(spark, sf001).alerts.count() + m1["inserted"]
    report = spark.read.option("header", True).csv(f"{out1}/open_alert_report")
    assert "not_done" in report.columns and report.count() > 0
    # second run over the version just written
    for name in ["pre_billing", "billing", "inbox_lines"]:
        os.symlink(f"{sf001}/{name}.parquet", f"{out1}/{name}.parquet")
    m2 = alert_jobs.run_alert_intake(spark, out1, out2, AS_OF)
    assert m2["inserted"] == 0


def test_alert_resolution_counts(spark, sf001):
    m = alert_jobs.run_alert_resolution(spark, sf001, fresh_dir(), AS_OF)
    assert m["closed_rebilled"] == alert_jobs.close_rebilled_alerts(spark, sf001).count()
    assert m["closed_listed"] >= 0


def test_claim_cleaning_restart_appends_no_change_twice(spark, sf001):
    out = fresh_dir()
    m1 = claim_jobs.run_claim_cleaning(spark, sf001, out, AS_OF)
    assert m1["changes_appended"] > 0
    m2 = claim_jobs.run_claim_cleaning(spark, sf001, out, AS_OF)
    assert m2["changes_appended"] == 0
    log = spark.read.parquet(f"{out}/change_log")
    assert log.count() == log.distinct().count() == m1["changes_appended"]
    passing = spark.read.text(f"{out}/clean_claims")
    assert passing.count() == m1["outcomes"]["pass"]


def test_flag_sync_dry_run_writes_only_changes(spark, sf001):
    out = fresh_dir()
    m = pending_jobs.run_flag_sync(spark, sf001, out, AS_OF, dry_run=True)
    assert sum(m.values()) == pending_jobs.flag_sync(spark, sf001).count()
    assert not os.path.exists(f"{out}/pending.parquet")
    out2 = fresh_dir()
    pending_jobs.run_flag_sync(spark, sf001, out2, AS_OF)
    nxt = spark.read.parquet(f"{out2}/pending.parquet")
    closed = pending_jobs.flag_sync(spark, sf001).filter(F.col("source") == "pending").select("id").distinct().count()
    before = Tables(spark, sf001).pending.filter("processed").count()
    assert nxt.count() == Tables(spark, sf001).pending.count()
    assert nxt.filter("processed").count() == before + closed


def test_pending_repair_and_fax_fill_jobs(spark, sf001):
    m = pending_jobs.run_pending_repair(spark, sf001, fresh_dir(), AS_OF)
    assert m["worklist"] == pending_jobs.pending_worklist(spark, sf001).count()
    out = fresh_dir()
    dry = routing_jobs.run_fax_fill(spark, sf001, out, AS_OF, dry_run=True)
    assert dry["changes"] > 0
    real = routing_jobs.run_fax_fill(spark, sf001, fresh_dir(), AS_OF)
    assert real["routed"] >= routing_jobs.fax_by_carrier(spark, sf001).count()


def test_updates_preserve_row_counts(spark, sf001):
    t = Tables(spark, sf001)
    n = t.pre_billing.count()
    assert prep_jobs.daily_claim_prep(spark, sf001).count() == n
    assert routing_jobs.fax_fill(spark, sf001).count() == n
    assert alert_jobs.enrich_alerts(spark, sf001).count() == t.alerts.count()
    assert pending_jobs.held_bill_cycle(spark, sf001).count() == t.pending.count()
    assert claim_jobs.normalize_claims(spark, sf001).count() == n


def test_diagnosis_fill_job(spark, sf001):
    out = fresh_dir()
    m = claim_jobs.run_diagnosis_fill(spark, sf001, out, AS_OF)
    nxt = spark.read.parquet(f"{out}/pre_billing.parquet")
    assert nxt.count() == Tables(spark, sf001).pre_billing.count()
    assert nxt.filter(F.col("content")["dx_code_desc"].isNotNull()).count() >= m["described"]


def test_alert_catch_up_goes_on_after_a_stop(spark, sf001):
    days = [dt.date(2022, 1, d) for d in (19, 20, 21)]
    whole, stopped = fresh_dir(), fresh_dir()
    want = sorted(alert_jobs.run_alert_catch_up(spark, sf001, whole, days).collect())
    assert [r.day for r in want] == days and sum(r.inserted for r in want) > 0
    alert_jobs.run_alert_catch_up(spark, sf001, stopped, days[:1])
    # a table that was written before the stop but never recorded
    Tables(spark, sf001).alerts.limit(3).write.parquet(f"{stopped}/alerts/2022-01-20-unrecorded")
    first = sorted(os.listdir(f"{stopped}/alerts"))
    assert sorted(alert_jobs.run_alert_catch_up(spark, sf001, stopped, days).collect()) == want
    assert set(first) < set(os.listdir(f"{stopped}/alerts"))

    def last_version(out):
        name = spark.read.parquet(f"{out}/finished_days").where(F.col("day") == F.lit(days[-1])).first().version
        return sorted(map(repr, spark.read.parquet(f"{out}/alerts/{name}").collect()))

    assert last_version(stopped) == last_version(whole)
    before = sorted(os.listdir(f"{stopped}/alerts"))
    assert sorted(alert_jobs.run_alert_catch_up(spark, sf001, stopped, days).collect()) == want
    assert sorted(os.listdir(f"{stopped}/alerts")) == before


def test_only_a_missing_table_counts_as_none(spark, sf001):
    out = fresh_dir()
    assert table_exists(spark, f"{sf001}/alerts.parquet") and not table_exists(spark, f"{out}/none")
    with open(f"{out}/broken.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        table_exists(spark, f"{out}/broken.parquet")


def test_next_versions_hold_each_change_once(spark, sf001):
    first, second = fresh_dir(), fresh_dir()
    alerts = Tables(spark, sf001).alerts
    day = alerts.agg(F.to_date(F.max("created_at"))).first()[0]
    alert_jobs.run_alert_load_removal(spark, sf001, first, day)
    left = Tables(spark, first).alerts
    assert left.count() == alerts.count() - alerts.where(F.to_date("created_at") == F.lit(day)).count() < alerts.count()
    alert_jobs.run_alert_load_removal(spark, first, second, day)
    assert Tables(spark, second).alerts.count() == left.count()

    listed = {r.pm_sk: r.content for r in claim_jobs.copy_loss_date_key(spark, sf001).collect()}
    claim_jobs.run_loss_date_copy(spark, sf001, first)
    before, after = ({r.pm_sk: r for r in Tables(spark, d).pre_billing.collect()} for d in (sf001, first))
    assert listed and set(after) == set(before)
    assert all(after[i].content == listed.get(i, r.content) and after[i][:-1] == r[:-1] for i, r in before.items())
    claim_jobs.run_loss_date_copy(spark, first, second)
    assert {r.pm_sk: r.content for r in Tables(spark, second).pre_billing.collect()} == {i: r.content for i, r in after.items()}


def test_replayed_alerts_are_a_version(spark, sf001):
    out = fresh_dir()
    alert_jobs.run_alert_feed_replay(spark, sf001, out)
    assert Tables(spark, out).alerts.exceptAll(alert_jobs.alert_feed_replay(spark, sf001)).isEmpty()


def test_every_resolved_facility_name_is_learned(spark, sf001):
    out = fresh_dir()
    pending_jobs.run_pending_repair(spark, sf001, out, AS_OF)
    wl = spark.read.parquet(f"{out}/worklist")
    resolved = {(r.facility_npi, r.facility) for r in pending_jobs.H.facility_name_repairs(wl, Tables(spark, sf001).registry).collect() if r.facility and r.new_facility}
    learned = spark.read.parquet(f"{out}/facility_xref").collect()
    assert all((r.canonical_name != "") == ((r.facility_npi, r.incoming_name) in resolved) for r in learned) and any(r.canonical_name for r in learned)
