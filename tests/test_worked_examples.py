"""Worked examples of the operators on small rows built here (made-up data)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimwright.functions.text import concat_text, format_fax, hold_flag
from claimwright.operators import pending as H
from claimwright.operators import routing as R
from claimwright.sources import inbox
from tests.rows import AS_OF, frame, ts


def claim(pm, content, **kw):
    base = {"pm_sk": pm, "src_sk": pm + 1, "cust_id": 101, "pat_acct": f"A{pm}", "status": "PB",
            "data_modified": False, "created_at": ts("2021-06-01 00:00:00"), "content": content}
    base.update(kw)
    return base


def pending_row(i, content, **kw):
    base = {"id": i, "cust_id": 101, "pat_acct": f"P{i}", "processed": False,
            "created_at": ts("2022-01-10 12:00:00"), "content": content}
    base.update(kw)
    return base


def test_reconcile_charges_examples(spark):
    lines = {"LX01_charge": "100", "LX02_charge": "50", "LX01_non_covered_charge": "20"}
    hold = "total charges <> sum of charges"
    rows = [pending_row(1, dict(lines, holding_info=hold, total_charges="300")),
            pending_row(2, dict(lines, holding_info=hold + "; state", total_charges="300.01")),
            pending_row(3, {"holding_info": hold, "total_charges": "10"})]
    out = {r.id: r for r in H.charge_repairs(frame(spark, "pending", rows)).collect()}
    assert out[1].action == "fixed" and out[1].line_sum == Decimal("150.00")
    assert out[1].patch == {"total_charges": "150.00", "balance": "150.00", "holding_flag": "N", "reject_flag": "N"}
    assert out[2].action == "rejected"
    assert out[2].patch["reject_info"] == hold + "; state" and out[2].patch["holding_info"] == ""
    assert out[2].patch["holding_flag"] == "Y" and out[2].patch["reject_flag"] == "Y"
    assert out[3].action == "held" and out[3].patch is None


def test_facility_name_example(spark):
    registry = spark.createDataFrame([("1000000001", "RB HOLDINGS, LLC", ["RIVER BEND MEDICAL CTR"])],
                                     "npi string, organization_name string, other_names array<string>")
    rows = [pending_row(1, {"holding_info": "facility name does not match", "facility_npi": "1000000001",
                            "facility": "RIVER_BEND_MEDICAL_CENTER"})]
    out = H.facility_name_repairs(frame(spark, "pending", rows), registry).collect()
    assert [(r.id, r.new_facility, r.holding_flag) for r in out] == [(1, "RIVER BEND MEDICAL CENTER", "N")]


def test_zip_trim_and_hold_flags(spark):
    rows = [pending_row(1, {"patient_zip": "10001-1234"}), pending_row(2, {"patient_zip": "10001"}), pending_row(3, {})]
    assert [(r.id, r.new_zip) for r in H.zip_trims(frame(spark, "pending", rows)).collect()] == [(1, "10001")]
    df = spark.createDataFrame([("facility name; ",), ("facility name; state",), (None,)], "h string")
    assert [r[0] for r in df.select(hold_flag("h")).collect()] == ["N", "Y", "Y"]


def test_close_accepted_window_and_hour(spark):
    pending = frame(spark, "pending", [
        pending_row(1, {}, pat_acct="X", created_at=ts("2021-12-23 08:00:00")),   # 29 days old
        pending_row(2, {}, pat_acct="X", created_at=ts("2021-12-22 08:00:00")),   # 30 days old
        pending_row(3, {}, pat_acct="X", processed=None)])
    accepted = frame(spark, "accepted", [{"cust_id": 101, "pat_acct": "X", "created_at": ts("2022-01-05 10:00:00")},
                                         {"cust_id": 101, "pat_acct": "X", "created_at": ts("2022-01-04 10:00:00")}])
    out = H.close_accepted(pending, accepted, AS_OF).collect()
    assert [(r.id, r.processed_at) for r in out] == [(1, ts("2022-01-05 09:00:00"))]


def test_first_and_last_rule_match(spark):
    carriers = spark.createDataFrame([("ACME MUTUAL", "111", "111")], "insurance_name string, fp_fax string, tp_fax string")
    state_fax = spark.createDataFrame([("ACME", "NY", "222")], "carrier string, state string, fax string")
    rules = R.carrier_fax_rules(carriers).unionByName(R.state_fax_rules(state_fax, "ACME"))
    c = frame(spark, "pre_billing", [claim(1, {"vx_carrier_insured_state": "NY"}, insurance_name="ACME MUTUAL",
                                           status="W", created_at=ts("2021-01-01 00:00:00"))])
    first = R.first_match(c, rules).collect()
    last = R.last_match(c, rules).collect()
    assert [(r.tier, r.target) for r in first] == [(1, "111")]
    assert [(r.tier, r.target) for r in last] == [(3, "222")]


def alert(pm, **kw):
    base = {"created_at": ts("2021-12-01 00:00:00"), "cust_id": 101, "pat_acct": "A", "pm_sk": pm, "src_sk": pm,
            "note": "N1", "code": "277-N1", "effective_date": dt.date(2022, 1, 10), "processed": False,
            "assigned": "Intake East"}
    base.update(kw)
    return base


def bill(pm, created, **kw):
    base = {"pm_sk": pm, "src_sk": pm, "cust_id": 101, "pat_acct": "A", "created_at": ts(created)}
    base.update(kw)
    return base


def test_correction_log_lines(spark):
    lines = spark.createDataFrame([
        # made-up correction log lines
        ("corrections_20220121_t.txt", 1, "1000001 | DOE JR (changed to DOE)", ts("2022-01-21 18:00:00")),
        ("corrections_20220121_t.txt", 2, "1000002 | ROE X (changed to [check])", ts("2022-01-21 18:00:00")),
        ("corrections_20220121_t.txt", 3, "I1000003|missing zip (to add zip 10001, to change city to Canton, "
                                          "to change state to NY)", ts("2022-01-21 18:00:00")),
    ], "file_name string, line_no bigint, line string, loaded_at timestamp_ntz")
    names = {r.pm_sk: r.last_name for r in inbox.parse_name_corrections(lines).collect()}
    assert names == {1000001: "DOE"}
    addr = inbox.parse_address_corrections(lines).collect()
    assert [(r.pm_sk, r.zip, r.city, r.state, r.addr1) for r in addr] == [(1000003, "10001", "Canton", "NY", None)]


def test_text_helpers(spark):
    df = spark.createDataFrame([("1 MAIN", None, "TOWN", "1-555-010-0199")], "a string, b string, c string, f string")
    r = df.select(concat_text(F.col("a"), ", ", F.col("b"), ", ", F.col("c")).alias("addr"), format_fax("f").alias("fax")).first()
    assert r.addr == "1 MAIN, , TOWN" and r.fax == "555-010-0199"
