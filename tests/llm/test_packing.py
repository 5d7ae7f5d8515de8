from collections import defaultdict

import numpy as np

from claimwright.llm.packing import Bm25Shard, best_first, pack, pack_shard
from claimwright.llm.subwords import encoder, tokenizer_json
from tests.llm.made_up import documents, prose


def test_every_token_lies_in_one_piece_and_windows_are_full(spark):
    texts = [(i, prose(i % 17, 30 + 37 * i % 400)) for i in range(60)] + [(60, None), (61, ""), (62, prose(3, 4_000)), (1, prose(1, 67))]
    pieces = pack(documents(spark, texts, sequence_id="clash"), window=128, shard_tokens=5_000).collect()
    encode = encoder(tokenizer_json()).encode
    want = sorted((i, encode(t or "") + np.array([1], dtype="<u4").tobytes()) for i, t in texts)
    assert len(pieces) > len(texts)
    sequences = defaultdict(list)
    by_doc = defaultdict(dict)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        assert len(p.token_ids) == 4 * p.length > 0
        by_doc[p.doc_id, p.doc_tokens].setdefault(p.start, []).append(bytes(p.token_ids))
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 128 and at & (at - 1) == 0  # full, or a power of two: no padding
    assert sum(p.length for p in pieces) == sum(len(ids) // 4 for _, ids in want)
    for i, ids in want:
        if i != 1:  # two documents have this id
            assert b"".join(x for _, (x,) in sorted(by_doc[i, len(ids) // 4].items())) == ids


def test_neighbours_are_ranked_by_shared_rare_terms():
    docs = [np.array(x, dtype="<u4") for x in ([1, 2, 3, 4], [5, 6, 7, 8], [1, 2, 3, 9], [1, 5, 6, 9])]
    scores = Bm25Shard(docs, np.ones(10, dtype=np.float32)).scores(np.array([0]))[0]
    assert list(best_first(scores, np.array([False, True, True, True]))) == [2, 3]
    assert list(best_first(scores, np.array([False, True, False, True]))) == [3]


def test_scores_and_order_equal_plain_bm25():
    rng = np.random.default_rng(4)
    docs = [rng.zipf(1.4, size=rng.integers(3, 300)).clip(0, 999).astype("<u4") for _ in range(300)] + [np.array([998], dtype="<u4")] * 3
    frequency = np.array([sum(t in own for own in map(set, docs)) for t in range(1_000)])
    idf = np.log1p((len(docs) - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    mean = np.mean([len(d) for d in docs])
    seeds = np.array([7, 0, 301, 150])
    got = Bm25Shard(docs, idf).scores(seeds)
    for row, seed in zip(got, seeds):
        want = np.zeros(len(docs))
        for term in set(docs[seed].tolist()):
            tf = np.array([np.sum(d == term) for d in docs])
            want += idf[term] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * np.array([len(d) for d in docs]) / mean))
        assert np.allclose(row, want, rtol=1e-4)
        unused = rng.random(len(docs)) < 0.7
        ranked = [d for d in np.argsort(-row, kind="stable").tolist() if unused[d] and row[d] > 0]
        assert list(best_first(row, unused, at_once=10)) == ranked


def test_all_terms_of_a_seed_count():
    # the first document shares 45 terms with the third, and its 15 most frequent ones with the second
    docs = [np.array(x, dtype="<u4") for x in ([*range(15)] * 2 + [*range(15, 60)], [*range(15)] + [*range(100, 145)], [*range(15, 60)] + [*range(200, 215)])]
    docs += [np.arange(300 + 60 * i, 360 + 60 * i, dtype="<u4") for i in range(20)]
    scores = Bm25Shard(docs, np.ones(2_000, dtype=np.float32)).scores(np.array([0]))[0]
    assert list(best_first(scores, np.ones(len(docs), dtype=bool))) == [0, 2, 1]


def test_a_seed_is_packed_with_its_neighbour():
    docs = [np.array(x * 2, dtype="<u4") for x in ([1, 2, 3], [7, 8, 9], [1, 2, 3], [7, 8, 9])]
    together = {frozenset(d for d, _, _ in s) for s in pack_shard(docs, np.ones(10, dtype=np.float32), 12)}
    assert together == {frozenset({0, 2}), frozenset({1, 3})}


def test_no_documents(spark):
    assert pack(documents(spark, {})).collect() == []
