import math
import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from claimwright.llm import attention, language_model
from claimwright.llm.attention import AttentionModel, classes_of, windows_of
from claimwright.llm.language_model import LM_TOKENIZER, Ranks, Subwords, score_subwords, score_texts, word_chances
from claimwright.llm.subwords import tokenizer_json
from tests.llm.made_up import documents, words


@pytest.mark.parametrize("n", [2, 3, 9, 10, 11, 50, 51])
def test_windows_score_each_target_once(n):
    rows, counts = windows_of(np.arange(n, dtype=np.uint16), 8, 3)
    assert sorted(rows[:, 1:][counts]) == list(range(1, n))


def test_subwords_equal_those_of_the_tokenizer():
    subwords = Subwords(tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], LM_TOKENIZER)))
    for word in [*words(random.Random(2), 300), "été,", "größe!!", "it's", "don't.", "x%%%", "a'", "l'été''s", "ªb", "'s", "...", "日本", "σς", "a1", "µ", "e\u0301", "\u00a0a", "b\u00a0", "<|endoftext|>", "abc<|endoftext|>"]:
        assert subwords.of(word.encode()) == subwords.tokenizer.encode(" " + word, add_special_tokens=False).ids, word


def small_model(groups: int = 0) -> AttentionModel:
    """Seven subwords: classes of their own, or the last ones in groups of two."""
    rng = np.random.default_rng(0)
    model = AttentionModel.new(rng.normal(size=(7 - groups, 7 - groups)), 6, width=4, within=rng.normal(size=(groups, 2)) if groups else None)
    for k in ("out", "mix", "member")[:3 if groups else 2]:
        model.p[k] = rng.normal(size=model.p[k].shape).astype(np.float32)
    return model


def model_in_parts() -> AttentionModel:
    """Seven subwords in five classes, which stand in three parts."""
    rng = np.random.default_rng(0)
    model = AttentionModel.new(rng.normal(size=(5, 5)), 6, width=4, within=rng.normal(size=(2, 2)), parts=np.array([0, 2, 4]))
    for k in ("out", "mix", "member", "part"):
        model.p[k] = rng.normal(size=model.p[k].shape).astype(np.float32)
    return model


def test_chances_in_parts_sum_to_one():
    model, marked = model_in_parts(), np.array([0, 0, 1, 1, 0])  # subwords 2, 3 and 4
    last = np.array([[1, 5, 3, target] for target in range(7)])
    logs, opens = model.log_probabilities(last, marked=marked)
    assert np.isclose(np.exp(logs[:, -1]).sum(), 1, atol=1e-5)
    assert np.allclose(opens.reshape(logs.shape)[:, -1], np.exp(logs[2:5, -1]).sum(), atol=1e-5)


def test_large_weights_keep_chances_finite():
    model = model_in_parts()
    for k in ("out", "mix", "member", "part"):
        model.p[k] *= 300
    last = np.array([[1, 5, 3, target] for target in range(7)])
    logs = model.log_probabilities(last)
    assert np.isfinite(logs).all() and np.isclose(np.exp(logs[:, -1]).sum(), 1, atol=1e-4)


def test_slopes_in_parts_equal_differences():
    model, rng = model_in_parts(), np.random.default_rng(3)
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    rows, counts = rng.integers(0, 7, (5, 7)), rng.random((5, 6)) < 0.8
    loss = lambda: -(model.log_probabilities(rows) * counts).sum() / counts.sum()
    slopes = model.slopes(rows, counts)
    assert set(slopes) == set(model.p)
    for name, (used, slope) in slopes.items():
        most = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        at, own = (used[most[0]], most[1]), slope[most]
        model.p[name][at] += 1e-4
        high = loss()
        model.p[name][at] -= 2e-4
        assert abs((high - loss()) / 2e-4 - own) < 1e-3 * (1 + abs(own)), name
        model.p[name][at] += 1e-4


def test_a_subword_is_weighed_against_few_others():
    counts = 1_000_000 // np.arange(1, 3_001)
    ranks = Ranks.fit(np.append(counts, 50_000), 255, np.arange(3_001) % 2 == 0)
    model = AttentionModel.new(np.zeros((ranks.classes, ranks.classes)), 6, width=4, within=ranks.within, parts=ranks.parts)
    following = np.sort(ranks.of[np.random.default_rng(0).choice(3_000, 5_000, p=counts / counts.sum())])
    context = np.zeros((len(following), 8), dtype=np.float32)
    weighed = sum(step.chances.size for step in model._steps(context, np.zeros(len(following), dtype=int), following))
    assert weighed / len(following) < 90


@pytest.mark.parametrize("groups", [0, 2])
def test_later_classes_change_nothing_and_probabilities_sum_to_one(groups):
    model, rows = small_model(groups), np.array([[1, 2, 3, 4, 5, 6, 0]])
    other = rows.copy()
    other[0, 4:] = 2
    assert np.allclose(model.log_probabilities(rows)[0, :3], model.log_probabilities(other)[0, :3], atol=1e-5)
    last = np.repeat(rows, 7, axis=0)
    last[:, -1] = range(7)
    assert np.isclose(np.exp(model.log_probabilities(last)[:, -1]).sum(), 1, atol=1e-4)


def test_every_subword_counts_as_context_and_as_target():
    model = small_model(2)
    rows = np.array([[1, last, target] for last in (3, 4, 5, 6) for target in (3, 4, 5, 6)])
    logs = model.log_probabilities(rows)[:, 1].reshape(4, 4)
    # how two members of a group compare depends on the context, and no two contexts are the same
    assert len(set(np.round(logs[:, 0] - logs[:, 1], 4))) == 4 and len(set(np.round(logs[:, 2] - logs[:, 3], 4))) == 4


def test_words_in_one_place_share_a_probability_of_one():
    model, opening = small_model(2), np.array([1, 1, 0, 0, 1])  # the groups hold 3, 4 and 5, 6
    begin, go_on, longest, chances, unfinished = (0, 1, 5, 6), (2, 3, 4), 4, 0.0, 0.0
    for n in range(1, longest + 1):
        for word in product(begin, *[go_on] * (n - 1)):
            logs, opens = model.log_probabilities(np.array([[1, 2, *word, 0]]), marked=opening)
            logs, opens = logs[0, 1:], opens[1:]
            chances += word_chances(logs, opens, np.array([0, n]))[0]
            if n == longest:
                unfinished += np.exp(logs[:n].sum()) * (1 - opens[n]) / opens[0]
    assert np.isclose(chances + unfinished, 1, atol=1e-4) and unfinished < 0.5


def test_groups_hold_subwords_of_one_kind():
    rng = np.random.default_rng(5)
    counts, openers = rng.integers(0, 9, 3_000), rng.random(3_000) < 0.3
    counts[-1], openers[-1] = 5, True
    ranks = Ranks.fit(counts, 20, openers)
    seen = counts > 0
    assert len(set(ranks.of[seen])) == seen.sum() and ranks.of[-1] == 0 and len(set(ranks.of[~seen]) - set(ranks.of[seen])) == 1
    classes = classes_of(ranks.of, *ranks.within.shape, ranks.classes)
    assert (ranks.opening[classes[seen]] == openers[seen]).all() and len(ranks.opening) == ranks.classes
    assert np.allclose(np.exp(ranks.within).sum(axis=1), 1, atol=1e-6)


@pytest.mark.parametrize("groups", [0, 2])
def test_slopes_equal_differences(groups):
    model, rng = small_model(groups), np.random.default_rng(3)
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    rows, counts = rng.integers(0, 7, (5, 7)), rng.random((5, 6)) < 0.8
    loss = lambda: -(model.log_probabilities(rows) * counts).sum() / counts.sum()
    for name, (used, slope) in model.slopes(rows, counts).items():
        most = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        at, own = (used[most[0]], most[1]), slope[most]
        model.p[name][at] += 1e-4
        high = loss()
        model.p[name][at] -= 2e-4
        assert abs((high - loss()) / 2e-4 - own) < 1e-3 * (1 + abs(own))
        model.p[name][at] += 1e-4


def test_slopes_are_the_same_in_parts(monkeypatch):
    model, rng = small_model(2), np.random.default_rng(4)
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    # only later windows use the first group
    rows, counts = np.concatenate([rng.choice([0, 1, 5, 6], (4, 7)), rng.integers(0, 7, (5, 7))]), rng.random((9, 6)) < 0.8
    whole = model.slopes(rows, counts)
    monkeypatch.setattr(attention, "PART", 2)
    monkeypatch.setattr(attention, "BLOCK", 3)
    parts = model.slopes(rows, counts)
    assert set(parts) == set(whole)
    for name, (used, slope) in whole.items():
        assert (parts[name][0] == used).all() and np.allclose(parts[name][1], slope, atol=1e-12), name


def test_short_texts_are_scored_together(monkeypatch):
    rng = np.random.default_rng(6)
    texts = [np.append(rng.integers(0, 40, n), 40).astype("<u4") for n in [*rng.integers(0, 60, 200), 9_000]]
    ranks = Ranks.fit(np.bincount(np.concatenate(texts), minlength=41), 30, np.arange(41) % 2 == 0)
    model = AttentionModel.new(rng.normal(size=(ranks.classes, ranks.classes)), language_model.WINDOW, within=ranks.within)
    alone = [next(score_subwords([ids], ranks, model)) for ids in texts]
    calls, plain = [], AttentionModel.log_probabilities
    monkeypatch.setattr(AttentionModel, "log_probabilities", lambda self, rows, *more: calls.append(len(rows)) or plain(self, rows, *more))
    together = list(score_subwords(texts, ranks, model))
    assert len(together) == len(texts) and len(calls) < 10
    for ids, own, other in zip(texts, alone, together):
        assert (other[0] == ids).all() and all(len(a) == len(ids) and np.allclose(a, b, atol=1e-4) for a, b in zip(own[1:], other[1:]))


@pytest.mark.parametrize("task_subwords", [1_000_000, 100])
def test_every_window_of_every_text_is_learned_from(spark, monkeypatch, task_subwords):
    monkeypatch.setattr(language_model, "TASK_SUBWORDS", task_subwords)
    # each subword occurs in one text only, and no window holds a whole text
    texts = np.arange(800, dtype="<u4").reshape(8, 100)
    encoded = spark.createDataFrame([(i, bytearray(ids.tobytes())) for i, ids in enumerate(texts)], "row bigint, ids binary").repartition(4)
    ranks = Ranks.fit(np.ones(801, dtype=np.int64), 801, np.ones(801, dtype=bool))
    model = AttentionModel.new(np.zeros((802, 802)), language_model.WINDOW, width=4, within=ranks.within)
    model.p["out"] += 0.1 * np.random.default_rng(0).normal(size=(4, 802)).astype(np.float32)  # with zeros, a first step leaves the others as they are
    before = model.p["embed"].copy()
    language_model._train(encoded, ranks, model, texts.size, least_steps=3)
    # what a text ends with is never followed by anything
    followed = ranks.of[texts[:, :-1]]
    assert (model.p["embed"] != before).any(axis=1)[followed].all()


def test_counts_equal_plain_ones_and_the_model_learns(spark):
    rng = random.Random(1)
    vocabulary = {lang: [lang + w for w in set(words(rng, 60))] for lang in "xyz"}
    texts: dict = {i: " ".join(rng.choices(vocabulary["xyz"[i % 3]], k=60)) for i in range(300)} | {300: None, 301: "", 302: "Unseen\tWORDS\x1chere", 303: "a" * 3_000}
    got = {r.doc_id: r for r in score_texts(documents(spark, texts, score="clash", n="clash"), common_words=50).collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    own = {i: [*(t or "").lower().replace("\t", " ").split(" "), None] if t else [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in own.items() if i not in held for w in ws)
    total = counts.total()
    assert set(got) == set(texts)
    for i, ws in own.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    plain = [i for i in held if i < 300]
    assert sum(got[i].score for i in plain) > sum(got[i].base_score for i in plain)


def test_no_documents(spark):
    assert score_texts(documents(spark, {})).collect() == []
