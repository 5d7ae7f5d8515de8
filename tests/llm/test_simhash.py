import random

import pytest
import xxhash

from claimwright.llm.simhash import BKTree, drop_near_duplicates, fingerprint, near_duplicates, near_links
from tests.llm.made_up import documents, prose, words


def plain_fingerprint(text: str, k: int) -> int:
    own = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        own = own.replace(c, " ")
    w = [x for x in own.split(" ") if x]
    if not w:
        return 0
    shingles = [" ".join(w[i:i + k]) for i in range(max(1, len(w) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "Eins", "a b", "A B c", "a b c d a b c d", "Été x\x1cy z\x0bw ÉTÉ q", prose(4, 700)])
def test_fingerprint_equals_plain_one(text):
    assert fingerprint(text, 3) == plain_fingerprint(text, 3)


def smallest_reachable(prints: dict[int, int], radius: int) -> dict[int, int]:
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if low[b] < low[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    low[a], changed = low[b], True
    return low


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts: dict = {0: None, 1: "", 2: "one", 3: "ONE"}
    for i in range(4, 120):
        own = words(random.Random(rng.randint(1, 12)), 300)
        own[rng.randrange(300)] = rng.choice(["changed", own[0]])
        texts[i] = " ".join(own)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(spark, texts, component_id="clash", fingerprint="clash")).collect()}
    prints = {i: plain_fingerprint(t or "", 3) for i, t in texts.items()}
    low = smallest_reachable(prints, 2)
    assert len(set(prints.values())) > len(set(low.values())) > 5
    assert {i: (f % (1 << 64), c) for i, (f, c) in got.items()} == {i: (prints[i], low[i]) for i in texts}


def test_chains_across_shards_are_followed(spark):
    value, chain = 0x0123456789ABCDEF, []
    for bit in range(0, 64, 2):  # each link flips two more bits
        chain.append(value)
        value ^= 3 << bit
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in chain]
    links = near_links(spark.createDataFrame(signed, "fingerprint bigint"), 2).collect()
    assert {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in links} == {frozenset(p) for p in zip(chain, chain[1:])}


def test_tree_finds_all_within_radius():
    rng = random.Random(1)
    values = {rng.getrandbits(8) for _ in range(150)}
    tree = BKTree()
    for v in values:
        tree.add(v)
    for q in range(256):
        assert sorted(tree.near(q, 2)) == sorted(v for v in values if (v ^ q).bit_count() <= 2)


def test_one_document_of_each_group_stays(spark):
    same = prose(1, 200)
    docs = documents(spark, [(7, same), (3, same), (3, same), (5, prose(2, 200)), (None, prose(3, 200)), (None, prose(4, 200)), (6, None), (7, prose(5, 200))], component_id="clash")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in left.collect()) == [-1, -1, 3, 5, 6, 7]


def test_no_documents(spark):
    assert near_duplicates(documents(spark, {})).collect() == []
