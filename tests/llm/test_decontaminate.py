import random
from collections import Counter

from claimwright.llm.decontaminate import ItemIndex, drop_contaminated, find_benchmark_passages, shingle_hashes, similarity, simhash
from tests.llm.made_up import documents, prose, words

ITEMS = [(i, " ".join(words(random.Random(100 + i), 12 + i))) for i in range(30)] + [(30, "too short"), (31, None), (32, "")]


def bench(spark):
    return spark.createDataFrame(ITEMS, "item_id bigint, text string")


def test_copies_and_light_edits_are_found_and_clean_documents_are_not(spark):
    item = dict(ITEMS)
    edited = item[29].split()
    edited[-2] = "other"
    half = " ".join(item[28].split()[:20])
    texts = {
        1: f"{prose(1, 300)} {item[3].upper()}! {prose(2, 300)}", 2: item[0].replace(" ", ",\n"), 3: " ".join([prose(3, 40), *edited, "end"]),
        4: f"{prose(4, 50)} {half} {prose(5, 50)}", 5: prose(6, 4_000), 6: None, 7: "", 8: "too short",
        9: f"{item[5]} {item[6]} {item[5]}",
    }
    docs = documents(spark, texts, item_id="clash")
    rows = find_benchmark_passages(docs, bench(spark)).collect()
    assert sorted(rows) == sorted(find_benchmark_passages(docs, bench(spark), part_bytes=300).collect())
    assert sorted(texts[9][r.start:r.end] for r in rows if r.doc_id == 9) == sorted([item[5], item[6], item[5]])
    found = {(r.doc_id, r.item_id): r for r in rows}
    assert set(found) == {(1, 3), (2, 0), (3, 29), (9, 5), (9, 6)}
    at = found[1, 3]
    assert texts[1][at.start:at.end] == item[3].upper() and at.similarity == 1.0
    left = drop_contaminated(docs, bench(spark))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [4, 5, 6, 7, 8]


def test_passages_are_those_of_all_windows():
    """Every window of a text is compared with every item."""
    rng = random.Random(11)
    items = [(i, " ".join(words(rng, 14))) for i in range(6)]
    index = ItemIndex(items, 5, radius=23)
    for _ in range(12):
        text = []
        for _ in range(5):
            own = dict(items)[rng.randrange(6)].split()
            own[rng.choice([0, 1, 7, 13])] = "changed"
            text += words(rng, rng.randrange(9)) + own
        own, found = shingle_hashes(text, 5), set()
        for i, item in items:
            weights = Counter(shingle_hashes(item.split(), 5).tolist())
            if any(similarity(Counter(own[a:a + 10].tolist()), weights) >= 0.8 for a in range(len(text) - 13)):
                found.add(i)
        assert {m[0] for m in index.matches(" ".join(text), 0.8)} == found


def test_index_finds_all_fingerprints_within_radius():
    index = ItemIndex([(i, t) for i, t in ITEMS if t], 5, radius=11)
    rng = random.Random(2)
    for own in index.prints.tolist():
        value = own
        for bit in rng.sample(range(64), rng.randint(0, 14)):
            value ^= 1 << bit
        assert index.near(value) == [i for i, p in enumerate(index.prints.tolist()) if (p ^ value).bit_count() <= 11]


def test_similar_windows_lie_within_the_radius():
    rng = random.Random(4)
    own = {rng.getrandbits(64) for _ in range(45)}
    for _ in range(200):  # 40 of 50 shingles shared: a similarity of 0.8
        shared = rng.sample(sorted(own), 40)
        changed = Counter(shared + [rng.getrandbits(64) for _ in range(5)])
        assert similarity(Counter(own), changed) == 0.8
        assert (simhash(changed) ^ simhash(Counter(own))).bit_count() <= 23


def test_empty_tables(spark):
    assert find_benchmark_passages(documents(spark, {}), bench(spark)).collect() == []
    assert find_benchmark_passages(documents(spark, {1: "a b c d e f"}), bench(spark).limit(0)).collect() == []
