"""Claims as they stood on any day, rebuilt from the correction logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.functions.text import file_date
from claimwright.sources.inbox import address_fixes, name_fixes

# payload key that each value of a correction line replaces
CORRECTED_KEYS = {
    "last_name": "vx_carrier_insured_last_name",
    "zip": "vx_carrier_insured_zip",
    "addr1": "vx_carrier_insured_address_1",
    "city": "vx_carrier_insured_city",
    "state": "vx_carrier_insured_state",
}


def corrections_by_day(lines: DataFrame) -> DataFrame:
    """``pm_sk, steps``: for each corrected claim, its days in order, each with all values set so far.

    Per claim, day and kind of line the last line counts.  A claim has one step per day at most."""
    def last_of_day(fixes: DataFrame, values: list[str]) -> DataFrame:
        order = F.struct("loaded_at", "file_name", "line_no")
        day = fixes.select(F.col("id").try_cast("bigint").alias("pm_sk"), file_date("file_name").alias("day"), order.alias("at"), F.struct(*values).alias("v"))
        return day.where("pm_sk is not null and day is not null").groupBy("pm_sk", "day").agg(F.max_by("v", "at").alias("v")).select("pm_sk", "day", "v.*")

    names = last_of_day(name_fixes(lines), ["last_name"])
    both = names.unionByName(last_of_day(address_fixes(lines), [k for k in CORRECTED_KEYS if k != "last_name"]), allowMissingColumns=True)
    days = both.groupBy("pm_sk", "day").agg(*[F.max(k).alias(k) for k in CORRECTED_KEYS])  # at most one line of the day sets a value
    so_far = Window.partitionBy("pm_sk").orderBy("day")
    state = days.select("pm_sk", F.struct("day", *[F.last(k, ignorenulls=True).over(so_far).alias(k) for k in CORRECTED_KEYS]).alias("step"))
    return state.groupBy("pm_sk").agg(F.array_sort(F.collect_list("step")).alias("steps"))


def claim_versions(pre_billing: DataFrame, lines: DataFrame) -> DataFrame:
    """``pm_sk, valid_from, valid_to, content``: every state that a claim's payload has been in.

    The first version is the stored one, without a start; a day that changes nothing adds none.
    A version holds until the next one starts.  A null payload counts as empty once it is corrected."""
    def held(step: Column, key: str) -> Column:
        return F.coalesce(step[key], P.get("content", CORRECTED_KEYS[key]))

    def changes(step: Column, i: Column) -> Column:
        before = F.get("steps", i - 1)  # null before the first step: the stored values
        same = F.lit(True)
        for key in CORRECTED_KEYS:
            same = same & held(step, key).eqNullSafe(held(before, key))
        return ~same

    claims = pre_billing.select("pm_sk", "content").join(corrections_by_day(lines), "pm_sk", "left")
    claims = claims.withColumn("steps", F.filter("steps", changes))
    versions = claims.select("pm_sk", "content", "steps", F.explode(F.sequence(F.lit(0), F.coalesce(F.size("steps"), F.lit(0)))).alias("i"))
    step = F.get("steps", F.col("i") - 1)
    corrected = P.set_present("content", {name: step[key] for key, name in CORRECTED_KEYS.items()})
    return versions.select("pm_sk", step["day"].alias("valid_from"), F.get("steps", F.col("i"))["day"].alias("valid_to"),
                           F.when(F.col("i") == 0, F.col("content")).otherwise(corrected).alias("content"))


def claims_on(pre_billing: DataFrame, versions: DataFrame, day: dt.date) -> DataFrame:
    """The claims table with every payload as it stood at the end of ``day``."""
    then = versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
    return pre_billing.drop("content").join(then.select("pm_sk", "content"), "pm_sk").select(*pre_billing.columns)
