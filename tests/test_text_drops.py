"""Raw text drops read as numbered lines, and a job run straight from them."""

import datetime as dt
import os
import tempfile

from claimwright.sources import inbox


def write_files(folder: str, files: dict) -> None:
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)


def test_read_text_drop_numbers_lines(spark):
    folder = tempfile.mkdtemp()
    # made-up feed and resolved-list files
    write_files(folder, {
        "alerts_20220121_x.txt": "Team One\n   1000001, 2000001, 500001 - A6:728 > missing accident state\n\nTeam Two\n"
                                 "   1000002, 2000002, 700002 - A7:0 > re-send the bill\n",
        "resolved_20220121_x.txt": "1000001\r\nresolved list\r\n1000002  fixed\r\n",
    })
    lines = inbox.read_text_drop(spark, folder)
    rows = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert rows[("alerts_20220121_x.txt", 1)] == "Team One"
    assert rows[("alerts_20220121_x.txt", 3)] == ""
    assert ("alerts_20220121_x.txt", 6) not in rows
    assert rows[("resolved_20220121_x.txt", 2)] == "resolved list"
    assert all(r.loaded_at is not None for r in lines.collect())
    feed = {r.pm_sk: (r.assigned, r.code) for r in inbox.parse_alert_feed(lines).collect()}
    assert feed == {1000001: ("Team One", "277-A6:728"), 1000002: ("Team Two", "277-A7:0")}
    assert sorted(r.pm_sk for r in inbox.read_resolved_ids(lines).collect()) == [1000001, 1000002]


def test_alert_intake_from_raw_feed_files(spark, sf001):
    from claimwright.plans import alert_jobs
    feed_dir, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    # a made-up feed naming claim ids that have no alerts yet
    write_files(feed_dir, {"alerts_20220121_raw.txt": "Intake East\n   1999999, 2999999, 0001 - A1:19 > claim acknowledged\n"})
    m = alert_jobs.run_alert_intake(spark, sf001, out, dt.date(2022, 1, 21), feed_path=feed_dir)
    assert m == {"inserted": 1, "inserted_without_bill": 1}


def test_large_file_is_split_and_numbered(spark):
    folder = tempfile.mkdtemp()
    # a made-up log large enough to be read in many splits
    write_files(folder, {"claims_20220121_big.log": "".join(f"noise {i}\n" for i in range(1, 120001)),
                         "resolved_20220121_small.txt": "1\n2\n"})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = inbox.read_text_drop(spark, folder)
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = [r for r in rows if r.file_name.startswith("claims_")]
    assert len(big) == 120000
    assert all(r.line == f"noise {r.line_no}" for r in big)
    small = sorted((r.line_no, r.line) for r in rows if r.file_name.startswith("resolved_"))
    assert small == [(1, "1"), (2, "2")]
