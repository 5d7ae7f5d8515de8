"""Facility-name resolution against a plain-Python version of the rules."""

import pyarrow.parquet as pq
import pytest

from claimwright.plans import pending_jobs
from tests import brute


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_resolve_facility_name_matches_python(spark, request, which):
    base = request.getfixturevalue(which)
    registry = {r["npi"]: r for r in pq.read_table(f"{base}/registry.parquet").to_pylist()}
    expected = {}
    for r in pq.read_table(f"{base}/pending.parquet").to_pylist():
        content = dict(r["content"] or [])
        hold = content.get("holding_info")
        if r["processed"] is not False or hold is None or "facility name" not in hold:
            continue
        reg = registry.get(content.get("facility_npi"))
        if reg is None:
            continue
        others = reg["other_names"] or []
        other = others[0] if others and others[0] is not None else ""
        expected[r["id"]] = brute.facility_name(content.get("facility"), reg["organization_name"], other)
    got = {row.id: (row.incoming, row.new_facility) for row in pending_jobs.resolve_facility_name(spark, base).collect()}
    assert got == expected
