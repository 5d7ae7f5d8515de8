import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwright.llm.common import fold_is
from claimwright.llm.quality import STATISTICS, QuadraticDiscriminant, drop_low_quality, fit_quality, score_quality, statistics
from claimwright.llm.toxicity import IDENTITY_TERMS, features_of, fit_toxicity, fit_words, score_toxicity, swapped_pairs
from tests.llm.made_up import documents, prose, words

LABELS = "doc_id bigint, quality int, toxic int, score double"


def junk(seed: int) -> str:
    return " ".join(w + "%%%" for w in words(random.Random(seed), 60)).upper()


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: odd ids are junk, every third has an insult; the last ones have no text."""
    texts = {i: (junk(i) if i % 2 else prose(i, 40 + i % 50)) + (" You fool." if i % 3 == 0 else "") for i in range(300)}
    labels = [(i, 1 - i % 2, int(i % 3 == 0), None) for i in texts] + [(5, None, None, 0.5), (999, 1, 1, None), (6, 0, 0, None)]
    docs = documents(spark, [*texts.items(), (400, None), (401, ""), (None, prose(1, 30)), (7, texts[7])], score="clash", label="clash")
    return docs, spark.createDataFrame(labels, LABELS)


def held_out_accuracy(scores, right, least: float) -> float:
    rows = [r for r in scores.collect() if r.held_out and r.doc_id < 300]
    assert len(rows) > 30 and all(0 <= r.score <= 1 for r in rows)
    return sum((r.score >= least) == right(r.doc_id) for r in rows) / len(rows)


def test_quality_on_held_out_documents(corpus):
    docs, labels = corpus
    model = fit_quality(docs, labels)
    scores = score_quality(docs, model)
    assert held_out_accuracy(scores, lambda i: i % 2 == 0, 0.3) > 0.97
    assert scores.count() == docs.count()
    left = drop_low_quality(docs, model)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect() if r.doc_id is not None and r.doc_id < 300]
    assert len(ids) > 140 and sum(i % 2 for i in ids) <= 3


def test_toxicity_on_held_out_documents(corpus):
    docs, labels = corpus
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    assert held_out_accuracy(scores, lambda i: i % 3 == 0, 0.5) > 0.97
    assert scores.count() == docs.count()


def test_held_out_labels_are_never_read(spark, corpus):
    docs, labels = corpus
    wrong = labels.selectExpr("doc_id", "if(crc32(cast(doc_id as string)) % 5 = 0, 1 - quality, quality) as quality")
    assert np.array_equal(fit_quality(docs, wrong).means, fit_quality(docs, labels).means)


@pytest.mark.parametrize("fit, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_without_labels_or_documents(spark, corpus, fit, score):
    docs, labels = corpus
    assert score(docs, fit(docs, labels.limit(0))).count() == docs.count()
    assert score(docs.limit(0), fit(docs.limit(0), labels)).collect() == []


def test_statistics_are_finite():
    for text in ("", " \n ", "1", "\n\na", "x" * 100_000, prose(1, 3_000)):
        assert len(statistics(text)) == len(STATISTICS) and np.isfinite(statistics(text)).all()


def test_discriminant_uses_class_covariances():
    """Both classes have the same mean; only their spread tells them apart."""
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.normal(0, 0.3, (500, 2)), rng.normal(0, 3, (500, 2))])
    y = np.repeat([0, 1], 500)
    assert ((QuadraticDiscriminant.fit(x, y).score(x) > 0.5) == y).mean() > 0.9


def test_identity_terms_lose_the_weight_that_swaps_expose():
    terms = {"group": ("reds", "blues")}
    texts = ["fool reds"] * 6 + ["fool"] * 2 + ["reds walk"] + ["blues walk"] * 9
    y = np.array([1] * 8 + [0] * 10)
    vocabulary = sorted(set().union(*(features_of(set(t.split())) for t in texts)))
    rows = [np.array([vocabulary.index(f) for f in sorted(features_of(set(t.split())))]) for t in texts]
    swaps = Counter(p for t in texts for p in swapped_pairs(t, terms))
    plain, fair = (fit_words(rows, y, vocabulary, swaps, fairness=f) for f in (0.0, 100.0))
    gap = [abs(np.log(m.score("reds sing") / m.score("blues sing"))) for m in (plain, fair)]
    assert gap[1] < 0.01 * gap[0] and gap[0] > 0.01
    assert fair.score("you fool") > 0.5 > fair.score("reds walk")


def test_swaps_stay_within_a_kind():
    pairs = swapped_pairs("Women sing. The blind see! Nobody else.", IDENTITY_TERMS)
    assert [p[0] for p in pairs] == ["women", "blind"]
    assert all(any(a in k and b in k and a != b for k in IDENTITY_TERMS.values()) for a, b in pairs)


def test_folds_depend_on_the_id_as_text(spark):
    rows = spark.range(100).select("id", fold_is(F.col("id"), 0).alias("held_out")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)
