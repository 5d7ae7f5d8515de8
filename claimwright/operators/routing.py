"""Claim routing: fax numbers and electronic payer ids set by ordered rules.

Rules live in a table (one row per rule) instead of one update statement
per rule.  A rule names a carrier pattern plus optional conditions (claim
status, creation cutoff, party, a payload key equal to a value, a claim
number prefix, no electronic payer id) and a target value.

Matching is done in three steps so that no claim is compared with every
rule: carrier patterns are matched against the *distinct* carrier names of
the claims (a nested loop over two small sets); that result is equi-joined back to the claims; and
key/value conditions and claim-number prefixes are part of the equi-join key.  The winning rule per
claim is picked with ``min_by``/``max_by`` on the rule order.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwright.functions import payload as P
from claimwright.functions.text import display_fax, normalized_fax, strip_ws

RULE_SCHEMA = T.StructType([
    T.StructField("tier", T.IntegerType()),
    T.StructField("rank_key", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("match_mode", T.StringType()),
    T.StructField("statuses", T.ArrayType(T.StringType())),
    T.StructField("created_after", T.TimestampNTZType()),
    T.StructField("party_col", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("rule_key", T.StringType()),
    T.StructField("rule_value", T.StringType()),
    T.StructField("claim_prefix", T.StringType()),
    T.StructField("require_no_edi", T.BooleanType()),
    T.StructField("target", T.StringType()),
])
RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]
FAX_STATUSES = ("W", "PB", "E")
FAX_TIERS = (1, 2, 3, 4, 5, 11)
# Carriers left to other routing (case-sensitive pattern on the carrier name)
SKIPPED_CARRIERS = "ATLAS|BEACON"
CURRENT_STATE_KEY = "vx_carrier_insured_state"
LEGACY_STATE_KEY = "cms_7_insured_state"


def as_rules(df: DataFrame) -> DataFrame:
    """Complete a partial rule frame with NULL columns, in rule-table order."""
    return df.select([(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in RULE_SCHEMA.fields])


def _ts(s: str) -> Column:
    return F.lit(s).cast("timestamp_ntz")


def carrier_fax_rules(carriers: DataFrame, skip: str = SKIPPED_CARRIERS) -> DataFrame:
    """Tier 1 (one fax for both parties) and tier 2 (a fax per party) rules
    from the carrier table.  The carrier name, trimmed, is the pattern."""
    c = carriers.filter(F.col("fp_fax").isNotNull() & F.col("tp_fax").isNotNull() & ~F.col("insurance_name").rlike(skip))
    rank = F.concat_ws("\u0000", F.col("insurance_name"), F.col("fp_fax"), F.col("tp_fax"))
    base = {"carrier": F.col("insurance_name"), "pattern": strip_ws("insurance_name"), "match_mode": F.lit("regex"),
            "statuses": F.array(*[F.lit(s) for s in FAX_STATUSES]), "created_after": _ts("2019-07-01 00:00:00"),
            "rank_key": rank}
    same = c.filter(F.col("fp_fax") == F.col("tp_fax")).select(
        F.lit(1).alias("tier"), *[v.alias(k) for k, v in base.items()], strip_ws("fp_fax").alias("target"))
    diff = c.filter(F.col("fp_fax") != F.col("tp_fax"))
    fp = diff.select(F.lit(2).alias("tier"), *[v.alias(k) for k, v in base.items()], F.lit("claim_type").alias("party_col"),
                     F.lit("FP").alias("party"), F.col("fp_fax").alias("target"))
    tp = diff.select(F.lit(2).alias("tier"), *[v.alias(k) for k, v in base.items()], F.lit("claim_type").alias("party_col"),
                     F.lit("TP").alias("party"), F.col("tp_fax").alias("target"))
    return as_rules(same).unionByName(as_rules(fp)).unionByName(as_rules(tp))


def name_part(carrier: str) -> Column:
    """Pattern that finds a carrier's name as plain text inside a longer one."""
    return F.concat(F.lit("\\Q"), F.col(carrier), F.lit("\\E"))


def state_fax_rules(entries: DataFrame, national: str) -> DataFrame:
    """Rules from faxes per carrier and insured state ``(carrier, state, fax)``.

    The national carrier comes first: by the current state key where a recent claim has no
    electronic payer (tier 3), then by the legacy key (tier 4).  The other carriers follow
    by name, each with its current key before its legacy key (tier 5)."""
    keyed = entries.select("carrier", name_part("carrier").alias("pattern"), F.col("state").alias("rule_value"), F.col("fax").alias("target"),
                           F.explode(F.array(F.lit(CURRENT_STATE_KEY), F.lit(LEGACY_STATE_KEY))).alias("rule_key"))
    first, current = F.upper("carrier") == national.upper(), F.col("rule_key") == CURRENT_STATE_KEY
    recent = first & current
    return as_rules(keyed.withColumns({
        "tier": F.when(recent, 3).when(first, 4).otherwise(5), "match_mode": F.lit("regex"),
        "statuses": F.array(*map(F.lit, FAX_STATUSES)), "created_after": F.when(recent, _ts("2019-01-01 00:00:00")), "require_no_edi": recent,
        "rank_key": F.concat_ws("\u0000", "carrier", F.when(current, "1").otherwise("2"), "rule_value")}))


def prefix_fax_rules(entries: DataFrame, tier: int = 11) -> DataFrame:
    """Rules for claims pending billing from faxes per carrier and claim-number prefix ``(carrier, prefix, fax)``.

    An entry without a prefix would fit every claim number, so it gives no rule."""
    return as_rules(entries.where("prefix is not null").select(
        F.lit(tier).alias("tier"), "carrier", name_part("carrier").alias("pattern"), F.lit("regex").alias("match_mode"),
        F.array(F.lit("PB")).alias("statuses"), F.col("prefix").alias("claim_prefix"), F.col("fax").alias("target"),
        F.concat_ws("\u0000", "carrier", "prefix").alias("rank_key")))


def open_for_fax() -> Column:
    return F.coalesce(F.col("data_modified") == F.lit(False), F.lit(False))


def fax_candidates(pre_billing: DataFrame) -> DataFrame:
    """Claims still open for fax routing (``data_modified = false``)."""
    return pre_billing.filter(open_for_fax())


def rule_matches(claims: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (claim, rule) pair whose conditions all hold:
    ``(pm_sk, tier, rank_key, carrier, target, rule_key, rule_value, claim_prefix)``."""
    keys = [CURRENT_STATE_KEY, LEGACY_STATE_KEY]
    c = claims.select(
        "pm_sk", "insurance_name", "status", "created_at", "claim_type", "claim_num",
        P.get("content", "vx_claim_type").alias("vx_claim_type"),
        P.get("content", "edi_payer_id").alias("__edi"),
        F.explode(F.array(
            F.struct(F.lit(None).cast("string").alias("k"), F.lit(None).cast("string").alias("v")),
            *[F.struct(F.lit(k).alias("k"), P.get("content", k).alias("v")) for k in keys])).alias("__kv"),
    ).select("*", F.col("__kv.k").alias("__k"), F.col("__kv.v").alias("__v")).drop("__kv")
    c = c.filter(F.col("__k").isNull() | F.col("__v").isNotNull())
    names = claims.select("insurance_name").filter(F.col("insurance_name").isNotNull()).distinct()
    # a pattern occurs once for each length of claim-number prefix among its rules
    pats = rules.select(F.col("pattern").alias("__pat"), F.col("match_mode").alias("__mode"), F.length("claim_prefix").alias("__length")).distinct()
    # exact names are an equi-join; only regex patterns need the nested loop
    exact = names.join(pats.filter(F.col("__mode") == "exact"), F.col("insurance_name") == F.col("__pat"))
    regex = pats.filter(F.col("__mode") == "regex")
    fuzzy = names.join(regex, F.regexp_like(F.col("insurance_name"), F.concat(F.lit("(?i)"), F.col("__pat"))), "inner")
    pairs = exact.unionByName(fuzzy)
    cp = c.join(pairs, "insurance_name", "inner")
    r = rules.select([F.col(x).alias(f"r_{x}") for x in RULE_COLUMNS])
    j = cp.join(r, F.col("__pat").eqNullSafe(F.col("r_pattern")) & F.col("__mode").eqNullSafe(F.col("r_match_mode"))
                & F.col("__k").eqNullSafe(F.col("r_rule_key")) & F.col("__v").eqNullSafe(F.col("r_rule_value"))
                & F.col("__length").eqNullSafe(F.length("r_claim_prefix"))
                & F.substring(F.col("claim_num"), F.lit(1), F.col("__length")).eqNullSafe(F.col("r_claim_prefix")), "inner")
    party_val = F.when(F.col("r_party_col") == "vx_claim_type", F.col("vx_claim_type")).otherwise(F.col("claim_type"))
    ok = ((F.col("r_statuses").isNull() | F.array_contains(F.col("r_statuses"), F.col("status")))
          & (F.col("r_created_after").isNull() | (F.col("created_at") > F.col("r_created_after")))
          & (F.col("r_party").isNull() | (party_val == F.col("r_party")))
          & (~F.coalesce(F.col("r_require_no_edi"), F.lit(False)) | F.col("__edi").isNull()))
    return j.filter(F.coalesce(ok, F.lit(False))).select(
        "pm_sk", *[F.col(f"r_{x}").alias(x) for x in ("tier", "rank_key", "carrier", "target", "rule_key", "rule_value",
                                                       "claim_prefix")])


def _pick(matches: DataFrame, first: bool) -> DataFrame:
    agg = F.min_by if first else F.max_by
    order = F.struct("tier", "rank_key", "target")
    return matches.groupBy("pm_sk").agg(agg(F.struct("tier", "carrier", "target", "rule_key", "rule_value",
                                                     "claim_prefix"), order).alias("__w")).select(
        "pm_sk", "__w.*")


def first_match(claims: DataFrame, rules: DataFrame) -> DataFrame:
    """The first matching rule per claim (lowest tier, then rule order)."""
    return _pick(rule_matches(claims, rules), True)


def last_match(claims: DataFrame, rules: DataFrame) -> DataFrame:
    """The last matching rule per claim (highest tier, then rule order)."""
    return _pick(rule_matches(claims, rules), False)


def last_resend_rule(claims: DataFrame, rules: DataFrame) -> DataFrame:
    """``(pm_sk, rule_no, fax)``: for each claim, the last re-send rule whose conditions all hold.

    A rule may ask for one claim, a part of the carrier's name in any case, the
    insured's state and the party.  Rules for one claim are joined by its id; the
    others are compared with the distinct carriers, states and parties only."""
    own = claims.select("pm_sk", F.upper("insurance_name").alias("__name"), F.upper(strip_ws(F.coalesce(
        P.get("content", CURRENT_STATE_KEY), P.get("content", LEGACY_STATE_KEY)))).alias("__state"), F.upper(strip_ws("claim_type")).alias("__party"))
    kind = ["__name", "__state", "__party"]
    r = rules.select(F.col("pm_sk").alias("__claim"), "carrier", "state", "party", "rule_no", "fax")
    holds = ((F.col("carrier").isNull() | F.contains(F.col("__name"), F.upper("carrier")))
             & (F.col("state").isNull() | (F.col("__state") == F.upper("state"))) & (F.col("party").isNull() | (F.col("__party") == F.upper("party"))))
    last = F.max(F.struct("rule_no", "fax")).alias("__r")
    single = own.join(r.filter("__claim is not null"), (F.col("pm_sk") == F.col("__claim")) & holds).groupBy("pm_sk").agg(last)
    general = own.select(*kind).distinct().join(r.filter("__claim is null"), holds).groupBy(*kind).agg(last)
    same = [own[c].eqNullSafe(general[c]) for c in kind]
    both = own.join(general, same).select("pm_sk", "__r").unionByName(single)
    return both.groupBy("pm_sk").agg(F.max("__r").alias("__r")).select("pm_sk", "__r.*")


def apply_fax(pre_billing: DataFrame, winners: DataFrame, with_tier: bool = False) -> DataFrame:
    """Next version: ``send_fax_number`` set and ``data_modified = true`` for routed claims.

    ``with_tier`` adds the ``tier`` of the rule that routed the claim."""
    w = winners.select("pm_sk", F.col("target").alias("__fax"), F.when(F.col("target").isNotNull(), F.col("tier")).alias("tier"))
    j = pre_billing.join(w, "pm_sk", "left")
    hit = F.col("__fax").isNotNull()
    return j.withColumns({
        "content": F.when(hit, P.set_keys("content", {"send_fax_number": F.col("__fax")})).otherwise(F.col("content")),
        "data_modified": F.when(hit, F.lit(True)).otherwise(F.col("data_modified")),
    }).select(*pre_billing.columns, *(["tier"] if with_tier else []))


# ------------------------------------------------------- electronic payer

def is_workers_comp() -> Column:
    lob = F.upper(strip_ws(P.get("content", "vx_carrier_lob")))
    return F.coalesce((lob == "WC") | lob.startswith("WORKERS COMP") | (P.get("content", "work_comp_flag") == "Y"),
                      F.lit(False))


def payer_rules(entries: DataFrame) -> DataFrame:
    """Rules from payer ids per carrier ``(entry_no, carrier, whole_name, edi_payer_id)``, in the order of their numbers.

    An entry fits carriers with exactly its name, or, unless it is a whole name, any name that holds it in any case."""
    return as_rules(entries.select(
        F.lit(1).alias("tier"), F.lpad(F.col("entry_no").cast("string"), 20, "0").alias("rank_key"), "carrier",
        F.when(F.col("whole_name"), F.col("carrier")).otherwise(name_part("carrier")).alias("pattern"),
        F.when(F.col("whole_name"), "exact").otherwise("regex").alias("match_mode"), F.col("edi_payer_id").alias("target")))


def assign_edi_payer(pre_billing: DataFrame, rules: DataFrame) -> DataFrame:
    """``(pm_sk, carrier, edi_payer_id)`` for professional WC claims: the last matching rule wins."""
    scope = pre_billing.filter((P.get("content", "claim_type") == "837P") & is_workers_comp())
    return last_match(scope, rules).select("pm_sk", "carrier", F.col("target").alias("edi_payer_id"))


# --------------------------------------------------------- fax reports

def fax_history(billing: DataFrame, pattern: str, k: int = 20) -> DataFrame:
    """Most recently used faxes of the carriers matching ``pattern``, with use counts."""
    b = billing.filter(F.col("insurance_name").rlike("(?i)" + pattern) & (F.coalesce(F.col("fax"), F.lit("")) != ""))
    g = b.groupBy(normalized_fax("fax").alias("__nf"), "insurance_name", "claim_type").agg(
        F.max("created_at").alias("last_billed"), F.count(F.lit(1)).alias("uses"))
    out = g.select("last_billed", display_fax("__nf").alias("fax"), "insurance_name", "claim_type", "uses", "__nf")
    return out.orderBy(F.col("last_billed").desc_nulls_last(), F.col("uses").desc(), F.col("fax"), F.col("insurance_name"),
                       F.col("claim_type"), F.col("__nf")).limit(k).drop("__nf")


def fax_usage_approx(billing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per normalized fax: exact uses and an estimate of distinct claims (HyperLogLog++)."""
    b = billing.filter(F.coalesce(F.col("fax"), F.lit("")) != "")
    return b.groupBy(normalized_fax("fax").alias("fax")).agg(
        F.count(F.lit(1)).alias("uses"), F.approx_count_distinct("pm_sk", rsd).alias("claims"))


def faxed_claims(pre_billing: DataFrame, billing: DataFrame, pattern: str) -> DataFrame:
    """One row per fax bill of the matching carrier's claims that carry a fax number."""
    claims = pre_billing.filter(~P.missing_null_or_empty("content", "send_fax_number")
                                & F.col("insurance_name").rlike("(?i)" + pattern)).select(
        "pm_sk", "cust_id", "pat_acct", "insurance_name",
        P.get("content", "vx_carrier_lob").alias("lob"), P.get("content", "send_fax_number").alias("fax"),
        P.get("content", "vx_claim_type").alias("tp_fp"))
    bills = billing.filter(F.col("sending_method") == "fax").select("pm_sk", F.to_date("created_at").alias("billed_at"))
    return claims.join(bills, "pm_sk", "inner").select(
        "lob", "billed_at", "cust_id", "pat_acct", "pm_sk", "fax", "insurance_name", "tp_fp")


def party_comparison(pre_billing: DataFrame) -> DataFrame:
    """The carrier's, patient's and claim's versions of name, street and phone
    beside the routing fields, ordered by carrier."""
    def three(a: str, b: str, c: str) -> Column:
        g = [F.coalesce(P.get("content", k), F.lit("")) for k in (a, b, c)]
        return F.concat(g[0], F.lit("|"), g[1], F.lit("|"), g[2])
    keys = ["claim_type", "vx_claim_type", "vx_carrier_lob", "vx_carrier_insured_state", "send_fax_number",
            "edi_payer_id", "vx_accident_state", "vx_date_of_loss"]
    return pre_billing.select(
        F.to_date("created_at").alias("created_date"), "pm_sk", "cust_id", "pat_acct", "claim_num", "insurance_name",
        *[P.get("content", k).alias(k) for k in keys],
        three("vx_carrier_insured_first_name", "vx_carrier_patient_first_name", "patient_firstname").alias("first_name"),
        three("vx_carrier_insured_last_name", "vx_carrier_patient_last_name", "patient_lastname").alias("last_name"),
        three("vx_carrier_insured_address_1", "vx_carrier_patient_address_1", "patient_addr1").alias("addr1"),
        three("vx_carrier_insured_phone", "vx_carrier_patient_phone", "patient_phone").alias("phone"),
    ).orderBy(F.col("insurance_name").asc_nulls_last(), "pm_sk")
