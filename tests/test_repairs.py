"""Odd input lines, replaced lookup files and rule order, with rows made up for the test."""

import datetime as dt

from claimwright.operators import routing as R
from claimwright.plans import claim_jobs
from claimwright.sources import inbox
from claimwright.sources.tables import SCHEMAS, read_table

LINES = "file_name string, line_no bigint, line string, loaded_at timestamp_ntz"


def lines(spark, name: str, texts: list[str]):
    return spark.createDataFrame([(name, i + 1, t, dt.datetime(2022, 1, 1)) for i, t in enumerate(texts)], LINES)


def test_claim_lines_hold_one_flat_object(spark):
    good = ['{"vx_pm_sk": 7, "a": 1.50, "b": 1e3, "c": true, "d": null, "e": "x, \\"y\\": 5, z"}', "{}", '  {"a":"1","a":"2"}']
    bad = ['{"a": {"b": 1}}', '{"a": [1]}', '{"a": 1} tail', '{"a": 1', "{'a': 1}", '{"a": 01}', '{"a": 1,}']
    rows = inbox.read_claim_lines(lines(spark, "claims_20220101_x.log", good + bad)).orderBy("line_no").collect()
    assert [r.valid for r in rows] == [True] * len(good) + [False] * len(bad)
    assert rows[0].content == {"vx_pm_sk": "7", "a": "1.50", "b": "1e3", "c": "true", "d": None, "e": 'x, "y": 5, z'}
    assert rows[0].pm_sk == 7 and rows[2].content == {"a": "2"}


def test_short_roster_lines(spark):
    rows = inbox.read_rosters(lines(spark, "101_b_20220101_x", ["Provider Name,Tax ID,NPI,Taxonomy", "one", "two,three", "A,B,12-3,45,T"])).orderBy("line_no").collect()
    assert [(r.billing_provider, r.billing_provider_taxid, r.billing_provider_npi, r.billing_provider_taxonomy) for r in rows] == [
        (None, None, None, "one"), (None, None, "two", "three"), ("AB", "123", "45", "T")]


def test_replaced_lookup_file_is_read_again(spark, sf001, tmp_path):
    for name in ("pre_billing", "address_ref"):
        read_table(spark, sf001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    assert claim_jobs.expand_zip4(spark, str(tmp_path)).count() > 0
    spark.createDataFrame([], SCHEMAS["address_ref"]).write.mode("overwrite").parquet(f"{tmp_path}/address_ref.parquet")
    assert claim_jobs.expand_zip4(spark, str(tmp_path)).count() == 0
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def claims(spark, rows: list[tuple]):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(i, n, p, s, {"vx_carrier_insured_state": s, "claim_type": "837P", "work_comp_flag": "Y"}) for i, n, p, s in rows],
                               "pm_sk bigint, insurance_name string, claim_type string, state string, content map<string,string>")
    return df.select("pm_sk", "insurance_name", "claim_type", "content", F.lit("PB").alias("status"), F.lit(None).cast("string").alias("claim_num"),
                     F.lit("2022-01-01").cast("timestamp_ntz").alias("created_at"))


def test_last_payer_entry_that_fits_wins(spark):
    entries = spark.createDataFrame([(9, "acme", False, "PART"), (10, "ACME MUTUAL", True, "WHOLE"), (11, "(A.B", False, "PLAIN"), (12, "Acme", True, "CASE")],
                                    "entry_no bigint, carrier string, whole_name boolean, edi_payer_id string")
    names = ["ACME MUTUAL", "Acme Mutual", "Acme (a.b)", "Acme xaxb", "Acme", "none", None]
    got = R.assign_edi_payer(claims(spark, [(i, n, "FP", "TX") for i, n in enumerate(names)]), R.payer_rules(entries))
    assert {r.pm_sk: r.edi_payer_id for r in got.collect()} == {0: "WHOLE", 1: "PART", 2: "PLAIN", 3: "PART", 4: "CASE"}


def test_state_faxes_of_the_national_carrier_come_first(spark):
    entries = spark.createDataFrame([("Zeta", "TX", "z"), ("Acme", "TX", "a"), ("Acme", "NY", "n")], "carrier string, state string, fax string")
    rows = claims(spark, [(1, "ACME ZETA", "FP", "TX"), (2, "acme", "FP", "NY"), (3, "zeta", "FP", "NY"), (4, "x", "FP", "TX")])
    got = {r.pm_sk: (r.tier, r.target) for r in R.first_match(rows, R.state_fax_rules(entries, "ZETA")).collect()}
    assert got == {1: (3, "z"), 2: (5, "n")}


def test_last_resend_rule(spark):
    rules = spark.createDataFrame([(1, None, "acme", None, None, "f1"), (2, 5, None, None, None, "f2"), (3, None, "(a.", "TX", None, "f3"), (4, None, None, "NY", "TP", "f4"), (5, 6, "zzz", None, None, "f5")],
                                  "rule_no bigint, pm_sk bigint, carrier string, state string, party string, fax string")
    rows = [(5, "ACME", "FP", "TX"), (6, "Acme (A.B)", "fp", "TX"), (7, "Acme", "TP", "NY"), (8, "Acme", None, None), (9, None, "FP", "TX")]
    assert {r.pm_sk: r.fax for r in R.last_resend_rule(claims(spark, rows), rules).collect()} == {5: "f2", 6: "f3", 7: "f4", 8: "f1"}
