"""Plain-Python versions of the claim-line rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

CANDIDATE = re.compile(r"^[ \t\n\x0b\f\r]{0,6}\{")


def inbox_rows(base: str) -> list[dict]:
    return pq.read_table(f"{base}/inbox_lines.parquet").to_pylist()


def parse_payload(text: str) -> dict | None:
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: p)
    except ValueError:
        return None
    if not isinstance(pairs, list):
        return None
    out: dict = {}
    for k, v in pairs:
        out[k] = v if v is None or isinstance(v, str) else json.dumps(v)
    return out


def claim_lines(base: str, strip_quotes: bool = False) -> dict:
    """(file_name, line_no) -> payload or None, for candidate claim lines."""
    out = {}
    for r in inbox_rows(base):
        if not r["file_name"].startswith("claims_") or not CANDIDATE.match(r["line"]):
            continue
        text = r["line"].replace("'", "") if strip_quotes else r["line"]
        out[(r["file_name"], r["line_no"])] = parse_payload(text)
    return out


def ymd(s) -> dt.date | None:
    if s is None or not re.fullmatch(r"\d{8}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y%m%d").date()
    except ValueError:
        return None


def triage(content: dict | None, invalid: str = "invalid") -> str:
    if content is None:
        return "reject"
    svc_key = "LX01_service_date" if content.get("claim_type") == "837P" else "LX001_service_date"
    loss, svc = ymd(content.get("vx_date_of_loss")), ymd(content.get(svc_key))
    if loss is None or svc is None:
        return invalid
    days = (loss - svc).days
    return "pass" if days <= 0 else "clamp" if days <= 7 else "error"


def pm_sk(content: dict | None):
    if content is None:
        return None
    v = content.get("vx_pm_sk")
    return int(v) if v is not None and re.fullmatch(r"[+-]?\d+", v) else None


STOP = ["COMMUNITY HOSPITAL", "CENTER", "CTR", "MEDICAL", "MEDICAL CENTER", "REGIONAL CENTER", "HOSPITAL COMPANY",
        "HOSPITAL CENTER", "COMMUNITY", "HSP", "HEALTH CENTER", "HEALTH CTR"]
CUT = re.compile(r"\b(DBA|INC|LLC|CO|CORP|CORPORATION)\b|\bA CAMPUS OF\b|\bA COMPANY OF\b")


def org_core(name: str) -> str:
    s = "".join(ch if (ch.isalnum() or ch in " &") else " " for ch in name.upper())
    s = re.sub(r"\s+", " ", s).strip()
    m = CUT.search(s)
    if m:
        s = s[:m.start()]
    return s.strip()


def strip_stop(name: str) -> str:
    for w in STOP:
        name = name.replace(w + "S", "").replace(w, "")
    return re.sub(r"\s+", " ", name).strip()


def facility_name(incoming_raw: str | None, legal: str, other: str) -> tuple[str | None, str]:
    incoming = None if incoming_raw is None else " ".join(x for x in incoming_raw.split("_") if len(x) > 3).upper()
    a, b = strip_stop(org_core(legal)), strip_stop(org_core(other))
    inc = incoming or ""
    sa = sum(1 for w in a.split(" ") if w and incoming is not None and w in inc)
    sb = sum(1 for w in b.split(" ") if w and incoming is not None and w in inc)
    base = b if (b != "" and sb > sa) else a
    found = [w for w in STOP if incoming is not None and w in inc]
    suffix = max(found, key=len) if found else ""
    return incoming, f"{base} {suffix}".strip()
