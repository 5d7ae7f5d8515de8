"""Held and rejected raw bills: the review worklist, its automatic repairs
(facility name, patient city and state, charge totals, zip) and the flag
sync that closes bills whose accounts were since accepted or rejected.

Repairs read the original payload and produce sparse patches, which are
merged in a fixed order (facility, city/state, charges, zip); one projection
therefore replaces the per-row update statements of a scripted run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.functions.money import money_text, to_money
from claimwright.functions.orgname import (
    incoming_facility, longest_stop_phrase, organization_core, strip_stop_phrases, token_score)
from claimwright.functions.text import concat_text, digits_only, hold_flag

RECENT_DAYS = 30
AUTO_HOLD_MARKER = "auto-hold"
# Patient addresses that are held back as foreign
FOREIGN_STATES = ("PR",)
FOREIGN_CITIES = ("HERMOSILLO", "SINGAPORE", "SINGPORE", "LIMA", "NEWTONKITTY")
ACCOUNT = ["cust_id", "pat_acct"]


def _day(d: dt.date | str) -> Column:
    return F.lit(d).cast("date")


def recent_open(df: DataFrame, as_of: dt.date | str, days: int = RECENT_DAYS) -> DataFrame:
    """Unprocessed rows (``processed = false``; NULL is not) younger than ``days`` days."""
    return df.filter(F.coalesce(F.col("processed") == F.lit(False), F.lit(False))
                     & (F.datediff(_day(as_of), F.to_date("created_at")) < days))


def accounts(df: DataFrame) -> DataFrame:
    return df.select(*ACCOUNT).distinct()


def domestic(df: DataFrame) -> DataFrame:
    """Patient zip of 5 or 9 digits, state and city not foreign; a NULL or
    absent value of any of them drops the row."""
    zip_len = F.length(digits_only(P.get("content", "patient_zip")))
    state = P.get("content", "patient_state")
    city = P.get("content", "patient_city")
    cond = zip_len.isin(5, 9) & ~state.isin(list(FOREIGN_STATES)) & ~city.isin(list(FOREIGN_CITIES))
    return df.filter(F.coalesce(cond, F.lit(False)))


def worklist(pending: DataFrame, accepted: DataFrame, rejected: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recent unprocessed domestic held bills whose account is neither accepted
    nor rejected.  ``notes`` that only record an automatic hold become NULL.

    Accepted and rejected are reduced to distinct accounts before the anti-joins.
    """
    w = recent_open(pending, as_of)
    w = w.join(accounts(accepted), ACCOUNT, "left_anti").join(accounts(rejected), ACCOUNT, "left_anti")
    w = domestic(w)
    notes = F.when(F.lower(F.col("notes")).contains(AUTO_HOLD_MARKER), F.lit(None).cast("string")).otherwise(F.col("notes"))
    return w.withColumn("notes", notes)


WORKLIST_COLUMNS = ["id", "cust_id", "pat_acct", "gross_charges", "notes", "is_exception_corrected", "processed",
                    "processed_at", "created_at", "content"]


def hold_reason() -> Column:
    """First non-empty of notes and the payload's hold text, then reject text, then the misspelt hold key."""
    return F.coalesce(F.nullif(F.col("notes"), F.lit("")), F.nullif(P.get("content", "holding_info"), F.lit("")),
                      P.get("content", "reject_info"), P.get("content", "hodling_info"))


def _address(prefix: str, second: str) -> Column:
    def part(k: str) -> Column:
        return P.get("content", f"{prefix}_{k}")
    return concat_text(part("addr1"), ", ", part(second), ", ", part("city"), ", ", part("state"), " ", part("zip"))


def worklist_view(wl: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The review view of a worklist (whose notes are already cleaned)."""
    total = F.coalesce(F.col("gross_charges"), F.round(to_money(P.get("content", "total_charges")), 0).cast("decimal(18,2)"))
    return wl.select(
        "id", F.to_date("created_at").alias("created_date"), P.get("content", "claim_type").alias("claim_type"),
        "cust_id", "pat_acct", total.alias("total_charges"), hold_reason().alias("hold_reason"),
        P.get("content", "billing_provider_taxid").alias("billing_provider_taxid"),
        _address("patient", "addr2").alias("patient_address"),
        P.get("content", "facility").alias("facility"), P.get("content", "facility_npi").alias("facility_npi"),
        _address("facility", "addr2").alias("facility_address"),
        P.get("content", "holding_flag").alias("holding_flag"), P.get("content", "reject_flag").alias("reject_flag"),
        F.datediff(_day(as_of), F.to_date("created_at")).cast("int").alias("aging"),
    ).orderBy(F.col("created_date").desc_nulls_last(), "cust_id", "pat_acct")


def facility_xref(wl: DataFrame) -> DataFrame:
    """Distinct incoming facility names on facility holds with their NPI and
    the number of held rows per name (counted before duplicates collapse).
    The per-name count is a grouped aggregate joined back NULL-safely, so a
    common name does not funnel into one window task."""
    held = wl.filter(hold_reason().rlike("(?i)facility name")).select(
        "cust_id", P.get("content", "facility").alias("incoming_name"),
        P.get("content", "facility_npi").alias("facility_npi"))
    counts = held.groupBy(F.col("incoming_name").alias("__name")).agg(F.count(F.lit(1)).alias("n"))
    j = held.join(counts, held["incoming_name"].eqNullSafe(counts["__name"]), "left").drop("__name")
    return j.select("cust_id", "incoming_name", F.lit("").alias("canonical_name"), "facility_npi", "n").distinct()


def learn_facility_names(xref: DataFrame, resolved: DataFrame) -> DataFrame:
    """Fill blank canonical names from resolved names by ``(facility_npi, incoming_name)``, the name as the bill has it."""
    r = resolved.groupBy(F.col("facility_npi").alias("__npi"), F.col("facility").alias("__in")).agg(
        F.min("new_facility").alias("__name"))
    j = xref.join(r, (xref["facility_npi"] == r["__npi"]) & (xref["incoming_name"] == r["__in"]), "left")
    name = F.when((F.col("canonical_name") == "") & F.col("__name").isNotNull(), F.col("__name")).otherwise(F.col("canonical_name"))
    return j.withColumn("canonical_name", name).select(*xref.columns)


# ---------------------------------------------------------------- repairs

def _hold_text() -> Column:
    return P.get("content", "holding_info")


def city_state_repairs(bills: DataFrame, address_ref: DataFrame) -> DataFrame:
    """Verified city and state for bills held for the city name or state."""
    trig = bills.filter(_hold_text().contains("city name") | _hold_text().contains("state"))
    z = trig.select("id", F.substring(digits_only(P.get("content", "patient_zip")), 1, 5).alias("zip5"),
                    hold_flag(_hold_text()).alias("holding_flag"))
    ref = address_ref.groupBy("zip5").agg(F.min(F.struct("city", "state")).alias("__cs"))
    return z.join(ref, "zip5", "inner").select(
        "id", F.col("__cs.city").alias("patient_city"), F.col("__cs.state").alias("patient_state"), "holding_flag",
        F.lit("N").alias("reject_flag"))


def charge_repairs(bills: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Charge-total holds: ``fixed`` when the relative gap to the line sum is
    within ``tolerance``, ``rejected`` otherwise, ``held`` when there is no
    usable line sum or total.  Carries the payload ``patch`` to apply."""
    trig = bills.filter(_hold_text().contains("<>") & _hold_text().contains("sum of charges"))
    line_sum = P.sum_line_charges("content")
    total = to_money(P.get("content", "total_charges"))
    staged = trig.select("id", "content", line_sum.alias("line_sum"), total.alias("__total"),
                         P.line_charge_count("content").alias("__n"))
    held = (F.col("__n") == 0) | (F.col("line_sum") == 0) | F.col("__total").isNull()
    ratio = F.try_divide(F.abs(F.col("__total") - F.col("line_sum")), F.col("line_sum"))
    action = F.when(held, F.lit("held")).when(ratio <= F.lit(tolerance), F.lit("fixed")).otherwise(F.lit("rejected"))
    flag = hold_flag(_hold_text())
    fixed = P.build({"total_charges": money_text("line_sum"), "balance": money_text("line_sum"),
                     "holding_flag": flag, "reject_flag": F.lit("N")})
    rejected = P.build({"reject_info": _hold_text(), "holding_info": F.lit(""), "reject_flag": F.lit("Y"),
                        "holding_flag": flag})
    out = staged.withColumn("action", action)
    patch = F.when(F.col("action") == "fixed", fixed).when(F.col("action") == "rejected", rejected)
    return out.select("id", "action", "line_sum", patch.alias("patch"), "content")


def zip_trims(bills: DataFrame) -> DataFrame:
    z = P.get("content", "patient_zip")
    return bills.filter(F.length(z) > 5).select("id", z.alias("old_zip"), F.substring(z, 1, 5).alias("new_zip"))


def facility_candidates(registry: DataFrame) -> DataFrame:
    """Registry legal name and first other name, reduced to their core words."""
    other = F.coalesce(F.try_element_at(F.col("other_names"), F.lit(1)), F.lit(""))
    return registry.select(
        "npi",
        strip_stop_phrases(organization_core(F.col("organization_name"))).alias("__legal"),
        strip_stop_phrases(organization_core(other)).alias("__other"),
    )


def facility_name_repairs(bills: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry name closest to the incoming facility name of facility holds.

    The legal name wins unless the other name is non-empty and shares
    strictly more words with the incoming name; the longest stop phrase
    found in the incoming name is appended."""
    trig = bills.filter(_hold_text().contains("facility name")).select(
        "id", P.get("content", "facility_npi").alias("facility_npi"), P.get("content", "facility").alias("facility"),
        incoming_facility(P.get("content", "facility")).alias("incoming"),
        hold_flag(_hold_text()).alias("holding_flag"))
    cand = facility_candidates(registry)
    j = trig.join(cand, trig["facility_npi"] == cand["npi"], "inner")
    legal_score = token_score(F.col("__legal"), F.col("incoming"))
    other_score = token_score(F.col("__other"), F.col("incoming"))
    base = F.when((F.col("__other") != "") & (other_score > legal_score), F.col("__other")).otherwise(F.col("__legal"))
    suffix = longest_stop_phrase(F.col("incoming"))
    new = F.trim(F.concat(base, F.lit(" "), F.coalesce(suffix, F.lit(""))))
    return j.select("id", "facility_npi", "facility", "incoming", new.alias("new_facility"), "holding_flag")


REPAIRS = ("facility", "city_state", "charges", "zip")


def repair_patches(wl: DataFrame, address_ref: DataFrame, registry: DataFrame) -> DataFrame:
    """One merged patch per bill from all four repairs, in the fixed order
    facility, city/state, charges, zip (later keys win)."""
    fac = facility_name_repairs(wl, registry).select("id", P.build({
        "facility": F.col("new_facility"), "holding_flag": F.col("holding_flag"), "reject_flag": F.lit("N")}).alias("p1"))
    city = city_state_repairs(wl, address_ref).select("id", P.build({
        "patient_city": F.col("patient_city"), "patient_state": F.col("patient_state"),
        "holding_flag": F.col("holding_flag"), "reject_flag": F.col("reject_flag")}).alias("p2"))
    chg = charge_repairs(wl).filter(F.col("patch").isNotNull()).select("id", F.col("patch").alias("p3"))
    zp = zip_trims(wl).select("id", P.build({"patient_zip": F.col("new_zip")}).alias("p4"))
    ids = wl.select("id")
    j = ids.join(fac, "id", "left").join(city, "id", "left").join(chg, "id", "left").join(zp, "id", "left")
    j = j.filter(F.coalesce(F.col("p1"), F.col("p2"), F.col("p3"), F.col("p4")).isNotNull())
    flags = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(n)) for c, n in
                                      zip(("p1", "p2", "p3", "p4"), REPAIRS, strict=True)]))
    j = j.withColumns({"patch": P.empty_map(), "repairs": flags})
    for c in ("p1", "p2", "p3", "p4"):
        j = j.withColumn("patch", P.merge("patch", F.col(c)))
    return j.select("id", "patch", "repairs")


def hold_summary(wl: DataFrame) -> DataFrame:
    """Rows and distinct accounts per hold flag (absent or NULL is one group)."""
    return wl.groupBy(P.get("content", "holding_flag").alias("holding_flag")).agg(
        F.count_distinct("pat_acct").alias("accounts"), F.count(F.lit(1)).alias("records"))


def hold_summary_approx(pending: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hold flag over all unprocessed bills: exact rows and an estimate of
    distinct accounts from a HyperLogLog++ sketch (mergeable per partition,
    so no account set is ever gathered in one place)."""
    open_ = pending.filter(F.coalesce(F.col("processed") == F.lit(False), F.lit(False)))
    acct = F.when(F.col("cust_id").isNotNull() & F.col("pat_acct").isNotNull(), F.xxhash64("cust_id", "pat_acct"))
    return open_.groupBy(P.get("content", "holding_flag").alias("holding_flag")).agg(
        F.approx_count_distinct(acct, rsd).alias("accounts"), F.count(F.lit(1)).alias("records"))


# -------------------------------------------------------------- flag sync

def _latest_accept(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy(*ACCOUNT).agg(F.max("created_at").alias("__accepted_at"))


def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def close_accepted(bills: DataFrame, accepted: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recent open bills whose account was accepted: ``(id, processed_at)``,
    the latest acceptance minus one hour."""
    r = recent_open(bills, as_of)
    return r.join(_latest_accept(accepted), ACCOUNT, "inner").select(
        "id", (F.col("__accepted_at") - one_hour()).alias("processed_at"))


def rejection_reason() -> Column:
    return F.coalesce(P.get("content", "holding_info"), P.get("content", "reject_info"))


def close_rejected_same_reason(pending: DataFrame, accepted: DataFrame, rejected: DataFrame,
                               as_of: dt.date | str) -> DataFrame:
    """Recent open held bills never accepted whose account was rejected for
    the same reason; ``processed_at`` is the account's latest rejection
    (by time, then id) minus one hour, whatever that rejection's reason."""
    r = recent_open(pending, as_of).join(accounts(accepted), ACCOUNT, "left_anti")
    reasons = rejected.select(*ACCOUNT, rejection_reason().alias("holding_info")).filter(
        F.col("holding_info").isNotNull()).distinct()
    same = r.join(reasons, [*ACCOUNT, "holding_info"], "left_semi")
    latest = rejected.groupBy(*ACCOUNT).agg(F.max_by("created_at", F.struct("created_at", "id")).alias("__rej_at"))
    return same.join(latest, ACCOUNT, "inner").select("id", (F.col("__rej_at") - one_hour()).alias("processed_at"))


def flag_sync(pending: DataFrame, rejected: DataFrame, accepted: DataFrame, as_of: dt.date | str) -> DataFrame:
    """All three closing rules, each reading the original inputs:
    ``(source, id, rule, processed_at)``."""
    a = close_accepted(pending, accepted, as_of).select(F.lit("pending").alias("source"), "id",
                                                          F.lit("accepted").alias("rule"), "processed_at")
    b = close_rejected_same_reason(pending, accepted, rejected, as_of).select(
        F.lit("pending").alias("source"), "id", F.lit("rejected").alias("rule"), "processed_at")
    c = close_accepted(rejected, accepted, as_of).select(F.lit("rejected").alias("source"), "id",
                                                           F.lit("rejected_accepted").alias("rule"), "processed_at")
    return a.unionByName(b).unionByName(c)


def apply_closures(table: DataFrame, closures: DataFrame) -> DataFrame:
    """Next version of ``pending`` or ``rejected``: closed ids get processed and processed_at."""
    c = closures.groupBy("id").agg(F.max("processed_at").alias("__at"))
    j = table.join(c, "id", "left")
    hit = F.col("__at").isNotNull()
    return j.withColumns({
        "processed": F.when(hit, F.lit(True)).otherwise(F.col("processed")),
        "processed_at": F.when(hit, F.col("__at")).otherwise(F.col("processed_at")),
    }).select(*table.columns)
