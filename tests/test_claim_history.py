"""Claim versions against a day-by-day replay, and patients against a plain union of claims."""

import datetime as dt
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from claimwright.operators.history import claim_versions
from claimwright.operators.patients import patient_index
from claimwright.plans import claim_jobs, review_jobs
from claimwright.plans.common import keep
from tests.brute import inbox_rows
from tests.rows import frame, ts

KEYS = {"to add zip ": "zip", "to change addr1 ": "address_1", "to change city ": "city", "to change state ": "state"}


def corrections(rows) -> dict:
    """claim id -> day -> values to set, from the last line of each kind."""
    out: dict = {}
    for r in sorted((r for r in rows if r["file_name"].startswith("corrections_")), key=lambda r: (r["loaded_at"], r["file_name"], r["line_no"])):
        day = dt.datetime.strptime(re.search(r"\d+", r["file_name"])[0], "%Y%m%d").date()
        name, address = re.match(r"(\d+) \| .*?changed to (.*)\)", r["line"]), re.match(r"I(\d+)\|.*to add zip ", r["line"])
        if name and "[" not in name[2]:
            out.setdefault(int(name[1]), {}).setdefault(day, {})["name"] = {"vx_carrier_insured_last_name": name[2].strip()}
        if address:
            found = {k: re.search(marker + r"([^,)]*)", r["line"]) for marker, k in KEYS.items()}
            values = {k: re.sub("^to ", "", m[1].strip()) for k, m in found.items() if m}
            out.setdefault(int(address[1]), {}).setdefault(day, {})["address"] = {f"vx_carrier_insured_{k}": v for k, v in values.items() if v}
    return out


def replay(claims, fixes):
    for pm_sk, content in claims:
        start, now = None, None if content is None else dict(content)
        for day, kinds in sorted(fixes.get(pm_sk, {}).items()):
            changed = {**(now or {}), **{k: v for values in kinds.values() for k, v in values.items()}}
            if changed != (now or {}):
                yield pm_sk, start, day, now
                start, now = day, changed
        yield pm_sk, start, None, now


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_versions_equal_a_replay_of_the_logs(spark, request, which):
    base = request.getfixturevalue(which)
    claims = pq.read_table(f"{base}/pre_billing.parquet", columns=["pm_sk", "content"]).to_pylist()
    want = list(replay(((r["pm_sk"], dict(r["content"]) if r["content"] is not None else None) for r in claims), corrections(inbox_rows(base))))
    got = [tuple(r) for r in claim_jobs.claim_versions(spark, base).collect()]
    assert sorted(map(repr_row, got)) == sorted(map(repr_row, want)) and len(want) > len(claims)


def repr_row(row) -> str:
    return repr((*row[:3], row[3] if row[3] is None else sorted(row[3].items())))


def test_any_day_is_rebuilt_from_the_written_versions(spark, sf001):
    out = tempfile.mkdtemp(prefix="claimwright-test-")
    claim_jobs.run_claim_versions(spark, sf001, out)
    claims = pq.read_table(f"{sf001}/pre_billing.parquet", columns=["pm_sk", "content"]).to_pylist()
    fixes = corrections(inbox_rows(sf001))
    days = sorted({d for f in fixes.values() for d in f})
    for day in (days[0] - dt.timedelta(1), days[len(days) // 2], days[-1]):
        then = {pm: {d: k for d, k in f.items() if d <= day} for pm, f in fixes.items()}
        want = {v[0]: v[3] for v in replay(((r["pm_sk"], dict(r["content"]) if r["content"] is not None else None) for r in claims), then)}
        got = claim_jobs.claims_on_day(spark, sf001, out, day).select("pm_sk", "content", "cust_id").collect()
        assert len(got) == len(claims) and {r.pm_sk: r.content for r in got} == want


def test_corrections_of_one_claim_by_day(spark):
    # made-up lines: a repeated value, a note to a person, two lines on one day and an empty city
    lines = [("corrections_20220103_a.txt", 1, "7 | OLD (changed to NEW)"), ("corrections_20220104_a.txt", 1, "7 | OLD (changed to NEW)"),
             ("corrections_20220105_a.txt", 1, "7 | NEW (changed to [check])"), ("corrections_20220106_a.txt", 1, "7 | NEW (changed to A)"),
             ("corrections_20220106_a.txt", 2, "7 | NEW (changed to B)"), ("corrections_20220106_a.txt", 3, "I7|missing zip (to add zip 12345, to change city )")]
    inbox = frame(spark, "inbox_lines", [dict(file_name=f, line_no=n, line=line, loaded_at=ts("2022-01-07")) for f, n, line in lines])
    claims = frame(spark, "pre_billing", [dict(pm_sk=7, src_sk=1, cust_id=1), dict(pm_sk=8, src_sk=1, cust_id=1, content={"a": None})])
    third, sixth = dt.date(2022, 1, 3), dt.date(2022, 1, 6)
    name, zip_code = "vx_carrier_insured_last_name", "vx_carrier_insured_zip"
    assert sorted(map(repr_row, claim_versions(claims, inbox).collect())) == sorted(map(repr_row, [
        (7, None, third, None), (7, third, sixth, {name: "NEW"}), (7, sixth, None, {name: "B", zip_code: "12345"}), (8, None, None, {"a": None})]))


def plain_patients(claims) -> dict:
    root: dict = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for r in claims:
        c = dict(r["content"] or {})
        account = None if r["pat_acct"] is None else r["pat_acct"].split("/")[0]
        ssn = re.sub("[^0-9]", "", c.get("patient_ssn") or "")
        name = tuple(" ".join((c.get(f"patient_{k}") or "").upper().split()) for k in ("firstname", "lastname", "dob"))
        keys = [("account", r["cust_id"], account)] * bool((account or "").strip()) + [("ssn", ssn)] * (len(ssn) == 9) + [("name", name)] * all(name)
        for k in keys:
            root[find(("key", k))] = find(("claim", r["pm_sk"]))
    groups: dict = {}
    for r in claims:
        groups.setdefault(find(("claim", r["pm_sk"])), []).append(r)
    return {r["pm_sk"]: (min(x["pm_sk"] for x in g), len(g), len({x["cust_id"] for x in g})) for g in groups.values() for r in g}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_patients_equal_a_plain_union(spark, request, which):
    base = request.getfixturevalue(which)
    want = plain_patients(pq.read_table(f"{base}/pre_billing.parquet", columns=["pm_sk", "cust_id", "pat_acct", "content"]).to_pylist())
    got = review_jobs.patient_index(spark, base).collect()
    assert len(got) == len(want) and {r.pm_sk: tuple(r)[1:] for r in got} == want
    assert any(n > 1 for _, n, _ in want.values())


def test_long_chains_and_blank_values(spark):
    # made-up claims: each shares its account with the one before and its number with the one after
    chain = [dict(pm_sk=100 - i, src_sk=1, cust_id=1, pat_acct=f"A{i // 2}/{i}", content={"patient_ssn": f"9000000{(i + 1) // 2:02}"}) for i in range(40)]
    alone = [dict(pm_sk=200 + i, src_sk=1, cust_id=1, pat_acct=a, content=c) for i, (a, c) in enumerate(
        [(None, None), (" ", {"patient_ssn": "12"}), ("/1", {"patient_firstname": "A", "patient_lastname": " ", "patient_dob": "20000101"})])]
    rows = {r.pm_sk: tuple(r)[1:] for r in patient_index(frame(spark, "pre_billing", chain + alone), keep).collect()}
    assert rows == {**{r["pm_sk"]: (61, 40, 1) for r in chain}, **{r["pm_sk"]: (r["pm_sk"], 1, 1) for r in alone}}
    assert patient_index(frame(spark, "pre_billing", []), keep).count() == 0
