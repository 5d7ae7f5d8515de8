"""Streams over files landing in several batches, with a restart in between."""

import os
import tempfile

import pyarrow.parquet as pq
from claimwright.sources import inbox
from claimwright.sources.tables import read_table
from claimwright.streaming import streams as S


def split_table(src: str, name: str, folder: str, parts: int, key: str) -> list[str]:
    t = pq.read_table(f"{src}/{name}.parquet")
    rows = t.to_pylist()
    groups: dict = {}
    for r in rows:
        groups.setdefault(hash(r[key]) % parts, []).append(r)
    paths = []
    for i, g in sorted(groups.items()):
        p = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(t.from_pylist(g, schema=t.schema), p)
        paths.append(p)
    return paths


def test_claim_stream_restart_exactly_once(spark, sf001):
    land, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    staged = tempfile.mkdtemp()
    paths = split_table(sf001, "inbox_lines", staged, 3, "file_name")
    os.rename(paths[0], os.path.join(land, os.path.basename(paths[0])))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    src = S.table_stream(spark, land, "inbox_lines").filter("file_name LIKE 'claims\\_%'")
    S.run_to_end(S.start_claim_lines(src, out, ck))
    for p in paths[1:]:
        os.rename(p, os.path.join(land, os.path.basename(p)))
    src = S.table_stream(spark, land, "inbox_lines").filter("file_name LIKE 'claims\\_%'")
    S.run_to_end(S.start_claim_lines(src, out, ck))
    got = S.claim_line_outcomes(spark, out)
    batch = S.triage_claim_lines(read_table(spark, sf001, "inbox_lines")).select("file_name", "line_no", "pm_sk", "outcome")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_feed_stream_joins_files_that_land_in_parts(spark, sf001):
    land, work, staged = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    paths = split_table(sf001, "inbox_lines", staged, 4, "line_no")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for p in reversed(paths):   # later files land first
        os.rename(p, os.path.join(land, os.path.basename(p)))
        src = S.table_stream(spark, land, "inbox_lines").filter("file_name LIKE 'alerts\\_%'")
        S.run_to_end(S.start_alert_feed(src, out, ck))
    got = S.distinct_feed_alerts(spark, out)
    first = inbox.first_occurrences(inbox.parse_alert_feed(read_table(spark, sf001, "inbox_lines")))
    expected = first.withColumnRenamed("feed_date", "first_feed_date")
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
