"""How the work that waits for people grows and shrinks from day to day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def backlog_by_day(sources: dict[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """Items opened, closed and still open per source and day, with the age of the oldest open one.

    An item opens when it was created and closes when it was processed, but never before it
    opened.  Items without a creation time, or whose state or closing time is unknown, are ignored.
    Items are first counted per pair of days, so the windows hold days and never items."""
    items = None
    for name, table in sources.items():
        opened = F.to_date("created_at")
        closed = F.when(F.col("processed"), F.greatest(F.to_date("processed_at"), opened))
        rows = table.where("created_at is not null and (processed = false or (processed = true and processed_at is not null))").select(
            F.lit(name).alias("source"), opened.alias("opened_on"), closed.alias("closed_on"))
        items = rows if items is None else items.unionByName(rows)
    spans = items.groupBy("source", "opened_on", "closed_on").agg(F.count("*").alias("n"))

    days = F.sequence(F.lit(first), F.lit(last))
    calendar = items.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, sources))).alias("source"), days.alias("days")).select("source", F.explode("days").alias("day"))
    none = F.lit(0).cast("bigint")
    moves = (spans.select("source", F.col("opened_on").alias("day"), F.col("n").alias("opened"), none.alias("closed"))
             .unionByName(spans.where("closed_on is not null").select("source", F.col("closed_on").alias("day"), none.alias("opened"), F.col("n").alias("closed")))
             .unionByName(calendar.select("source", "day", none.alias("opened"), none.alias("closed"))))
    so_far = Window.partitionBy("source").orderBy("day")
    counts = moves.groupBy("source", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")).withColumn(
        "open_items", F.sum(F.col("opened") - F.col("closed")).over(so_far))

    # The oldest open item was opened on day o from the time when all earlier ones are closed until
    # the last item of day o closes: these stretches don't overlap, so each day is in one at most.
    until = F.max(F.coalesce("closed_on", F.lit(last) + F.expr("interval 1 day")).cast("date"))
    earlier = Window.partitionBy("source").orderBy("opened_on").rowsBetween(Window.unboundedPreceding, -1)
    oldest = (spans.groupBy("source", "opened_on").agg(until.alias("until"))
              .withColumn("since", F.greatest("opened_on", F.max("until").over(earlier), F.lit(first)))
              .withColumn("until", F.least(F.date_sub("until", 1), F.lit(last))).where("since <= until")
              .select("source", "opened_on", F.explode(F.sequence("since", "until")).alias("day")))
    return counts.where(F.col("day").between(F.lit(first), F.lit(last))).join(oldest, ["source", "day"], "left").select(
        "source", "day", "opened", "closed", "open_items", F.datediff("day", "opened_on").alias("oldest_days"))
