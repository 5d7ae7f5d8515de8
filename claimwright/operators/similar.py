"""Names and addresses that are spelt almost alike, found by joins on what they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.functions.text import collapse_ws, digits_only, empty_to_null


def _parts(name: Column) -> Column:
    """The different runs of three characters; a shorter name is its own part."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(name) - 2)), lambda i: F.substring(name, i, F.lit(3)))
    return F.array_distinct(runs)


def similar_names(names: DataFrame, percent: int = 60) -> DataFrame:
    """``name_a, name_b, similarity`` for every pair of different names that share at least ``percent`` of their parts.

    A name's parts are ordered from the rarest on.  Two similar names must share one of
    their first parts, as many as may differ and one more, so only those are joined
    and no similar pair is lost.  ``name_a`` comes first by code points."""
    parts = names.select("name").distinct().withColumn("parts", _parts(F.col("name")))
    each = parts.select("name", F.size("parts").alias("size"), F.explode("parts").alias("part"))
    common = each.groupBy("part").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("name").orderBy("n", "part"))
    # a name of n parts shares at least percent * n of them with a similar one
    first = each.join(common, "part").withColumn("rank", rank).where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    a, b = (first.select(F.col("part"), F.col("name").alias(f"name_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    sizes = (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    pairs = a.join(b, "part").where((F.col("name_a") < F.col("name_b")) & sizes).select("name_a", "name_b").distinct()
    whole_a, whole_b = (parts.select(F.col("name").alias(f"name_{x}"), F.col("parts").alias(f"parts_{x}")) for x in "ab")
    shared, all_parts = F.size(F.array_intersect("parts_a", "parts_b")), F.size(F.array_union("parts_a", "parts_b"))
    return (pairs.join(whole_a, "name_a").join(whole_b, "name_b").where(100 * shared >= percent * all_parts)
            .select("name_a", "name_b", (shared / all_parts).alias("similarity")))


def similar_carriers(pre_billing: DataFrame, billing: DataFrame, carriers: DataFrame) -> DataFrame:
    """Pairs of carrier names that are spelt alike, with how many bills carry each and whether the carrier list knows it."""
    def named(df: DataFrame, name: Column) -> DataFrame:
        return df.select(collapse_ws(F.upper(name)).alias("name")).where("name <> ''")

    billed = named(billing, F.col("insurance_name")).groupBy("name").agg(F.count("*").alias("bills"))
    known = named(carriers, F.col("insurance_name")).distinct()
    written = named(pre_billing, F.col("insurance_name")).union(named(pre_billing, P.get("content", "vx_carrier_name"))).distinct()
    out = similar_names(written.union(billed.select("name")).union(known))
    for x in "ab":
        out = (out.join(billed.select(F.col("name").alias(f"name_{x}"), F.col("bills").alias(f"bills_{x}")), f"name_{x}", "left")
               .join(known.select(F.col("name").alias(f"name_{x}"), F.lit(True).alias(f"known_{x}")), f"name_{x}", "left"))
    return out.select("name_a", "name_b", "similarity", *(F.coalesce(f"bills_{x}", F.lit(0)).cast("bigint").alias(f"bills_{x}") for x in "ab"),
                      *(F.coalesce(f"known_{x}", F.lit(False)).alias(f"known_{x}") for x in "ab"))


def _deletions(text: Column) -> Column:
    """Hashes of the text and of all texts with one character less."""
    without = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), without))


def _address(street: Column, city: Column, state: Column, zip_code: Column) -> Column:
    """The four parts joined by ``|``; null if one is missing."""
    parts = [empty_to_null(collapse_ws(F.upper(p))) for p in (street, city, state)]
    whole = F.concat(*(F.concat(p, F.lit("|")) for p in parts), empty_to_null(F.substring(digits_only(zip_code), 1, 5)))
    return whole


def suggest_addresses(pre_billing: DataFrame, address_ref: DataFrame, prefixes: tuple[str, ...] = ("patient", "facility", "pay_to")) -> DataFrame:
    """Verified addresses that differ from an unverified one on a claim by one inserted, deleted or replaced character.

    Two texts one edit apart share a text that one deletion makes of each, or are
    one deletion apart.  So different addresses and verified ones are joined on
    the hashes of their deletions, and the few pairs found are compared exactly."""
    verified = address_ref.select("zip9", _address(F.col("addr1"), F.col("city"), F.col("state"), F.col("zip5")).alias("suggestion")).where("suggestion is not null")
    content = F.col("content")
    own = F.array(*(F.struct(F.lit(p).alias("prefix"), _address(*(P.get(content, f"{p}_{k}") for k in ("addr1", "city", "state", "zip"))).alias("address")) for p in prefixes))
    claims = pre_billing.select("pm_sk", F.inline(own)).where("address is not null")
    unverified = claims.select("address").distinct().join(verified.select(F.col("suggestion").alias("address")), "address", "left_anti")
    index = verified.select("suggestion").distinct().select("suggestion", F.explode(_deletions(F.col("suggestion"))).alias("mark"))
    found = (unverified.select("address", F.explode(_deletions(F.col("address"))).alias("mark")).join(index, "mark").select("address", "suggestion").distinct()
             .where(F.levenshtein("address", "suggestion") == 1))
    return claims.join(found, "address").join(verified, "suggestion").select("pm_sk", "prefix", "zip9", "address", "suggestion")
