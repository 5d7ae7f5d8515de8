"""Claim-line parsing and triage against plain-Python versions of the rules."""

import duckdb
import pytest

from claimwright.plans import claim_jobs, oracle
from claimwright.plans.registry import NAMED_QUERIES
from tests import brute


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_read_claim_lines_matches_python_json(spark, request, which):
    base = request.getfixturevalue(which)
    expected = brute.claim_lines(base)
    got = {(r.file_name, r.line_no): (r.valid, r.pm_sk, r.content)
           for r in claim_jobs.read_claim_lines(spark, base).collect()}
    assert set(got) == set(expected)
    for key, payload in expected.items():
        valid, pm, content = got[key]
        assert valid == (payload is not None), key
        assert content == payload, key
        assert pm == brute.pm_sk(payload), key


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_claim_cleaning_outcomes_match_python(spark, request, which):
    base = request.getfixturevalue(which)
    expected = {k: brute.triage(v, invalid="reject") for k, v in brute.claim_lines(base, strip_quotes=True).items()}
    rows = claim_jobs.claim_cleaning(spark, base).collect()
    got = {(r.file_name, r.line_no): r.outcome for r in rows}
    assert got == expected
    for r in rows:
        assert (r.content is None) == (r.outcome == "reject")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_claim_lines_stream_equals_batch_triage(spark, request, which):
    base = request.getfixturevalue(which)
    expected = {k: brute.triage(v, invalid="reject") for k, v in brute.claim_lines(base).items()}
    rows = NAMED_QUERIES["claim_lines_stream"](spark, base).collect()
    got = {(r.file_name, r.line_no): r.outcome for r in rows}
    assert len(rows) == len(got)
    assert got == expected


def test_correct_last_names_matches_python(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW inbox_lines AS SELECT * FROM '{sf001}/inbox_lines.parquet'")
    fixes = dict(con.execute(oracle.reference_sql("parse_name_corrections")).fetchall())
    expected = {}
    for key, payload in brute.claim_lines(sf001).items():
        if payload is None or payload.get("vx_pm_sk") is None:
            continue
        pid = payload["vx_pm_sk"]
        if pid.isdigit() and int(pid) in fixes and str(int(pid)) == pid:
            new = fixes[int(pid)]
            if payload.get("vx_carrier_insured_last_name") != new:
                expected[key] = dict(payload, vx_carrier_insured_last_name=new)
    got = {(r.file_name, r.line_no): r.content for r in claim_jobs.correct_last_names(spark, sf001).collect()}
    assert got == expected
