"""Payload map functions behave like Python dict updates (random made-up maps)."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from claimwright.functions import payload as P

KEYS = ["a", "b", "c", "LX01_charge", "LX001_charge", "total_charges", "x y"]


def rand_map(rnd):
    return {k: rnd.choice([None, "", "1", "2.50", "v"]) for k in rnd.sample(KEYS, rnd.randint(0, len(KEYS)))}


def test_merge_set_drop_match_dicts(spark):
    rnd = random.Random(5)
    rows = [(i, rand_map(rnd), rand_map(rnd), rnd.choice([None, "n"])) for i in range(300)]
    df = spark.createDataFrame(rows, "i int, m map<string,string>, p map<string,string>, v string")
    out = df.select(
        "i",
        P.merge("m", F.col("p")).alias("merged"),
        P.set_keys("m", {"a": F.col("v"), "z": "k"}).alias("set"),
        P.set_present("m", {"a": F.col("v"), "b": F.col("v")}).alias("present"),
        P.drop_keys("m", ["a", "LX01_charge"]).alias("dropped"),
        P.sum_line_charges("m").alias("lines"),
    ).collect()
    for (i, m, p, v), r in zip(rows, sorted(out, key=lambda r: r.i)):
        assert r.merged == {**m, **p}
        assert r.set == {**m, "a": v, "z": "k"}
        assert r.present == ({**m, "a": v, "b": v} if v is not None else m)
        assert r.dropped == {k: x for k, x in m.items() if k not in ("a", "LX01_charge")}
        want = sum((Decimal(x) for k, x in m.items() if "LX" in k and "charge" in k and "non_covered" not in k
                    and x not in (None, "", "v")), Decimal("0"))
        assert r.lines == want


def test_last_value_wins_on_repeated_keys(spark):
    rnd = random.Random(9)
    lines, expected = [], []
    for _ in range(200):
        pairs = [(rnd.choice(["a", "b", "c"]), rnd.choice(["1", "2", None])) for _ in range(rnd.randint(0, 6))]
        body = ", ".join(f'"{k}": ' + ("null" if v is None else f'"{v}"') for k, v in pairs)
        lines.append(("{" + body + "}",))
        expected.append(dict(pairs))
    df = spark.createDataFrame(lines, "line string").withColumn("i", F.monotonically_increasing_id())
    got = [r.m for r in df.select("i", P.last_value_wins(F.from_json("line", "map<string,string>")).alias("m"))
           .orderBy("i").collect()]
    assert got == expected
