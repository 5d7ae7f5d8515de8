"""The one-pass rule join equals applying the rules one after another."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from claimwright.operators import routing as R
from tests.rows import frame

STATES = ["NY", "NJ", "PA", None]


def sequential(claims, rules):
    """Apply rules in (tier, rank) order; a claim routed once is not routed again."""
    out = {}
    for r in sorted(rules, key=lambda r: (r["tier"], r["rank_key"], r["target"])):
        for c in claims:
            if c["pm_sk"] in out or c["data_modified"] is not False:
                continue
            name = c["insurance_name"]
            if name is None:
                continue
            if r["match_mode"] == "exact":
                if name != r["pattern"]:
                    continue
            elif not re.search(r["pattern"], name, re.IGNORECASE):
                continue
            if r["statuses"] is not None and c["status"] not in r["statuses"]:
                continue
            if r["created_after"] is not None and not c["created_at"] > r["created_after"]:
                continue
            if r["party"] is not None and c["claim_type"] != r["party"]:
                continue
            if r["rule_key"] is not None and (c["content"] or {}).get(r["rule_key"]) != r["rule_value"]:
                continue
            if r["claim_prefix"] is not None and not (c["claim_num"] or "").startswith(r["claim_prefix"]):
                continue
            out[c["pm_sk"]] = r["target"]
    return out


def test_rule_join_equals_sequential_model(spark):
    rnd = random.Random(11)
    carriers = ["ACME MUTUAL", "ACME AUTO", "BOLT INS. GROUP", "CREST CASUALTY CO"]  # made-up names
    rules = []
    for i in range(40):
        tier = rnd.choice([1, 2, 3, 4, 11])
        carrier = rnd.choice(carriers)
        mode = rnd.choice(["regex", "exact"])
        pattern = carrier if mode == "exact" else rnd.choice([carrier, carrier.split()[0], "INS. G"])
        rules.append({
            "tier": tier, "rank_key": f"{i:03d}", "carrier": carrier, "pattern": pattern, "match_mode": mode,
            "statuses": rnd.choice([None, ["W", "PB"], ["PB"]]),
            "created_after": rnd.choice([None, dt.datetime(2021, 1, 1)]),
            "party_col": "claim_type", "party": rnd.choice([None, "FP", "TP"]),
            "rule_key": None, "rule_value": None, "claim_prefix": rnd.choice([None, None, "12", "9"]),
            "require_no_edi": None, "target": f"fax{i}",
        })
        if tier in (3, 4):
            rules[-1]["rule_key"] = R.CURRENT_STATE_KEY if tier == 3 else R.LEGACY_STATE_KEY
            rules[-1]["rule_value"] = rnd.choice(STATES[:-1])
    claims = []
    for pm in range(1, 301):
        content = {R.CURRENT_STATE_KEY: rnd.choice(STATES), R.LEGACY_STATE_KEY: rnd.choice(STATES)}
        claims.append({
            "pm_sk": pm, "src_sk": pm, "cust_id": 101, "pat_acct": str(pm),
            "insurance_name": rnd.choice(carriers + ["acme mutual", "OTHER", None]),
            "claim_type": rnd.choice(["FP", "TP", None]), "status": rnd.choice(["W", "PB", "E", "S"]),
            "claim_num": rnd.choice([None, "12345", "98765", "555"]),
            "data_modified": rnd.choice([False, False, True, None]),
            "created_at": rnd.choice([dt.datetime(2020, 6, 1), dt.datetime(2021, 6, 1)]),
            "content": {k: v for k, v in content.items() if v is not None},
        })
    rule_df = R.as_rules(spark.createDataFrame(rules, R.RULE_SCHEMA))
    claim_df = frame(spark, "pre_billing", claims)
    got = {r.pm_sk: r.target for r in R.first_match(R.fax_candidates(claim_df), rule_df).collect()}
    assert got == sequential(claims, rules)
    assert R.fax_candidates(claim_df).filter(F.col("data_modified")).count() == 0
