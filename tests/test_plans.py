"""Physical plans stay JVM-side and never pair rows blindly."""

import contextlib
import io

import pytest

from claimwright.plans.registry import NAMED_QUERIES

STREAMS = {"claim_lines_stream", "alert_feed_stream", "rebilled_alerts_stream", "alerts_snapshot_restore",
           "daily_claim_prep"}
BATCH = sorted(n for n in NAMED_QUERIES if n not in STREAMS)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation_or_cartesian_product(spark, sf001, name):
    text = plan_text(NAMED_QUERIES[name](spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text
    # the only nested loops allowed compare distinct carrier names with rule patterns or name parts
    if "BroadcastNestedLoopJoin" in text:
        assert "regexp_like" in text or "RLIKE" in text.upper() or "Contains(__name" in text


def test_scan_prunes_columns(spark, sf001):
    text = plan_text(NAMED_QUERIES["latest_bill"](spark, sf001))
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("policy_number" not in line for line in scan)


def test_hot_key_sides_are_broadcast(spark, sf001):
    for name in ("open_alert_report", "facility_xref", "fax_by_carrier"):
        text = plan_text(NAMED_QUERIES[name](spark, sf001))
        assert "BroadcastExchange" in text, name
