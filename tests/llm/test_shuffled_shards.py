from collections import Counter, defaultdict

import pytest

from claimwright.llm.shuffled_shards import read_shards, write_shards
from tests.llm.made_up import documents, prose

TEXTS = [(i, prose(i, 3 + i % 40)) for i in range(500)] + [(500, None), (501, ""), (None, "no id"), (3, "another text"), (7, prose(7, 10)), (7, prose(7, 10)), (502, "é𝄞 " * 30_000)]


def shards_of(spark, path, docs, **options) -> dict[int, list]:
    write_shards(docs, str(path), **options)
    out = defaultdict(list)
    for r in sorted(read_shards(spark, str(path)).collect(), key=lambda r: (r.shard, r.slot)):
        out[r.shard].append(r)
    return out


@pytest.mark.parametrize("shards, bucket_bytes", [(7, 4_000), (3, 1 << 30), (600, 1 << 30)])
def test_every_row_lies_in_one_place_of_even_shards(spark, tmp_path, shards, bucket_bytes):
    got = shards_of(spark, tmp_path / "out", documents(spark, TEXTS, shard="clash", bucket="clash"), shards=shards, bucket_bytes=bucket_bytes)
    rows = [r for own in got.values() for r in own]
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(TEXTS)
    assert all(r["size"] == len((r.text or "").encode()) + 16 for r in rows)
    assert all([r.slot for r in own] == list(range(len(own))) for own in got.values())
    counts = [len(got.get(i, ())) for i in range(shards)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(TEXTS)


def test_order_depends_on_the_seed_and_not_on_the_partitions(spark, tmp_path):
    orders = []
    for name, partitions, seed in (("a", 3, 7), ("b", 11, 7), ("c", 3, 8)):
        got = shards_of(spark, tmp_path / name, documents(spark, TEXTS, partitions), shards=5, bucket_bytes=4_000, seed=seed)
        orders.append([(r.doc_id, r.text) for i in range(5) for r in got[i]])
    assert orders[0] == orders[1] != orders[2]
    # neighbours in the table don't stay together: 499 pairs of neighbours, about one of which is expected by chance
    places = {i: at for at, (i, _) in enumerate(orders[0]) if i is not None}
    assert sum(abs(places[i] - places[i + 1]) == 1 for i in range(499)) < 12


def test_no_documents(spark, tmp_path):
    assert shards_of(spark, tmp_path / "out", documents(spark, {})) == {}
