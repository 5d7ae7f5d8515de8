"""Provider enrollment: roster rows from three layouts, the provider profile
seen on a customer's claims, and the backfill of missing NPI, address and
phone from that profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.functions.money import to_money
from claimwright.functions.text import concat_text, digits_only, strip_ws
from claimwright.operators.relational import distinct_string_agg

ENROLL_COLUMNS = ["cust_id", "billing_provider_taxid", "billing_provider", "billing_provider_npi",
                  "billing_provider_addr", "billing_provider_phone", "billing_provider_taxonomy"]
NAME_SEP, NPI_SEP, ADDR_SEP, PHONE_SEP = ";  ", "; ", ";   ", "; "


def provider_address() -> Column:
    def part(k: str) -> Column:
        return P.get("content", f"billing_provider_{k}")
    return concat_text(part("addr1"), ", ", part("city"), ", ", part("state"), " ", part("zip"))


def provider_profile(pre_billing: DataFrame, enrolled_taxids: DataFrame) -> DataFrame:
    """Per claim customer and enrolled tax id: distinct names, NPIs, addresses
    and non-empty phones on the claims, each sorted and joined.

    Claims are reduced to distinct value rows before grouping so that a
    large customer's claims collapse map-side."""
    ids = enrolled_taxids.select(F.col("billing_provider_taxid").alias("__tid")).distinct()
    claims = pre_billing.select(
        "cust_id",
        P.get("content", "billing_provider_taxid").alias("billing_provider_taxid"),
        P.get("content", "billing_provider").alias("name"),
        P.get("content", "billing_provider_npi").alias("npi"),
        provider_address().alias("addr"),
        F.nullif(P.get("content", "billing_provider_phone"), F.lit("")).alias("phone"),
    )
    claims = claims.join(ids, claims["billing_provider_taxid"] == ids["__tid"], "left_semi").distinct()
    return claims.groupBy("cust_id", "billing_provider_taxid").agg(
        distinct_string_agg("name", NAME_SEP).alias("billing_provider"),
        distinct_string_agg("npi", NPI_SEP).alias("billing_provider_npi"),
        distinct_string_agg("addr", ADDR_SEP).alias("billing_provider_addr"),
        distinct_string_agg("phone", PHONE_SEP).alias("billing_provider_phone"),
    )


def backfill(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Fill NULL NPI, address and phone of roster rows from the profile of the
    same customer and tax id; non-NULL cells are kept."""
    p = profile.select("cust_id", "billing_provider_taxid",
                       F.col("billing_provider_npi").alias("__npi"),
                       F.col("billing_provider_addr").alias("__addr"),
                       F.col("billing_provider_phone").alias("__phone"))
    j = rows.join(p, ["cust_id", "billing_provider_taxid"], "left")
    return j.withColumns({
        "billing_provider_npi": F.coalesce("billing_provider_npi", "__npi"),
        "billing_provider_addr": F.coalesce("billing_provider_addr", "__addr"),
        "billing_provider_phone": F.coalesce("billing_provider_phone", "__phone"),
    }).select(*rows.columns)


def enrollment_rows(rosters: DataFrame) -> DataFrame:
    """Roster rows as enrollment rows: layouts a and b lose identical rows;
    in layout c the last line per customer and tax id wins (files by
    arrival, then name; lines by number)."""
    ab = rosters.filter(F.col("layout").isin("a", "b")).select(*ENROLL_COLUMNS).distinct()
    c = rosters.filter(F.col("layout") == "c")
    order = F.struct("loaded_at", "file_name", "line_no")
    c_last = c.groupBy("cust_id", "billing_provider_taxid").agg(
        F.max_by(F.struct(*[x for x in ENROLL_COLUMNS if x not in ("cust_id", "billing_provider_taxid")]), order).alias("__v"))
    c_rows = c_last.select("cust_id", "billing_provider_taxid", *[
        F.col(f"__v.{x}").alias(x) for x in ENROLL_COLUMNS if x not in ("cust_id", "billing_provider_taxid")])
    return ab.unionByName(c_rows.select(*ENROLL_COLUMNS))


def refresh_customer_names(enrollment: DataFrame, customers: DataFrame) -> DataFrame:
    """Set ``cust_name`` on every enrollment row as the customer table has it.

    Of several entries for a customer the one with the highest ``entry_no`` counts.
    Rows of customers without an entry keep their name."""
    names = customers.groupBy("cust_id").agg(F.max_by(F.struct("cust_name"), "entry_no").alias("__entry"))
    named = F.when(F.col("__entry").isNotNull(), F.col("__entry.cust_name")).otherwise(F.col("cust_name"))
    return enrollment.join(names, "cust_id", "left").withColumn("cust_name", named).select(*enrollment.columns)


def tax_id_digits(taxid: Column | str) -> Column:
    """A tax id by its digits, with the leading zeros that were lost; NULL without digits."""
    digits = digits_only(taxid)
    return F.when(digits != "", F.when(F.length(digits) < 9, F.lpad(digits, 9, "0")).otherwise(digits))


def enrollment_gaps(pre_billing: DataFrame, rosters: DataFrame, customers: DataFrame) -> DataFrame:
    """Providers that bill for a client without standing on its rosters, with their claims and charges.

    Claims are summed per client and tax id before they meet the rosters.  ``enrolled_elsewhere``
    tells whether another client's roster has the tax id."""
    enrolled = rosters.select("cust_id", tax_id_digits("billing_provider_taxid").alias("taxid")).where("taxid is not null").distinct()
    billed = pre_billing.select("cust_id", tax_id_digits(P.get("content", "billing_provider_taxid")).alias("taxid"), to_money(P.get("content", "total_charges")).alias("charges"), "created_at")
    billed = billed.where("taxid is not null").groupBy("cust_id", "taxid").agg(
        F.count("*").alias("claims"), F.coalesce(F.sum("charges"), F.lit(0)).cast("decimal(28,2)").alias("charges"), F.to_date(F.max("created_at")).alias("last_claim"))
    names = customers.groupBy("cust_id").agg(strip_ws(F.max_by("cust_name", "entry_no")).alias("cust_name"))
    elsewhere = enrolled.select("taxid").distinct().withColumn("elsewhere", F.lit(True))
    return (billed.join(enrolled, ["cust_id", "taxid"], "left_anti").join(elsewhere, "taxid", "left").join(names, "cust_id", "left")
            .select("cust_id", "taxid", "cust_name", "claims", "charges", "last_claim", F.col("elsewhere").isNotNull().alias("enrolled_elsewhere")))
