"""One patient id for all claims of the same person."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.functions.text import account_of, collapse_ws, digits_only, strip_ws


def identities() -> Column:
    """What a claim tells about its person, as texts that equal those of other claims of that person:
    the client's account, the social security number, and full name with day of birth."""
    account, ssn = account_of("pat_acct"), digits_only(P.get("content", "patient_ssn"))
    name = [collapse_ws(F.upper(P.get("content", f"patient_{k}"))) for k in ("firstname", "lastname", "dob")]
    known = (name[0] != "") & (name[1] != "") & (name[2] != "")
    found = F.array(F.when(strip_ws(account) != "", F.concat(F.lit("account "), F.col("cust_id").cast("string"), F.lit(" "), account)),
                    F.when(F.length(ssn) == 9, F.concat(F.lit("ssn "), ssn)),
                    F.when(known, F.concat(F.lit("name "), *[p for n in name for p in (n, F.lit("\n"))])))
    return F.array_compact(found)


def linked_groups(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, root`` for every linked node but the roots, from links ``node, root`` with ``root < node``.

    The root is the smallest node that can be reached.  Each pass first hangs all larger neighbours
    of a node under the smallest node that it knows, then all smaller ones; long chains at least
    halve.  ``keep`` writes a pass and reads it back, so that a lost executor costs no earlier pass."""
    now, seen = keep(links.distinct()), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now
        seen = state
        around = now.union(now.select("root", "node")).toDF("node", "other")
        smallest = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        down = around.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), "root").distinct()
        smallest = down.groupBy("node").agg(F.min("root").alias("low"))
        up = down.join(smallest, "node")
        now = keep(up.select("node", F.col("low").alias("root")).union(up.where("root > low").select("root", "low")).distinct())


def patient_index(pre_billing: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``pm_sk, patient_id, claims, clients``: the smallest claim id of each claim's person, with the person's claims and clients.

    Claims that share an account, a social security number or a name with day of birth are one
    person's, also through other claims.  Each is linked to the smallest claim with the same
    value, never to all of them, so a value that many claims share costs one link per claim."""
    told = keep(pre_billing.select("pm_sk", F.explode_outer(identities()).alias("told")).where("told is not null"))
    shared = told.groupBy("told").agg(F.min("pm_sk").alias("root"), F.max("pm_sk").alias("last")).where("root < last").select("told", "root")
    persons = linked_groups(told.join(shared, "told").where("root < pm_sk").select(F.col("pm_sk").alias("node"), "root"), keep)
    claims = pre_billing.select("pm_sk", "cust_id").join(persons.withColumnRenamed("node", "pm_sk"), "pm_sk", "left").select(
        "pm_sk", "cust_id", F.coalesce("root", "pm_sk").alias("patient_id"))
    sizes = (claims.groupBy("patient_id", "cust_id").agg(F.count("*").alias("n")).groupBy("patient_id")
             .agg(F.sum("n").alias("claims"), F.count("*").alias("clients")))
    return claims.join(sizes, "patient_id").select("pm_sk", "patient_id", "claims", "clients")
