"""Toxicity scores that don't depend on which group a text mentions.

A logistic model over the words of a text is fitted with a counterfactual
penalty: in labelled sentences that mention a group, each identity term is
swapped for others of its kind, and every change of the score that this makes
costs.  Weight that only a group's name would carry is driven out, so neutral
mentions aren't taken for toxic ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.common import fold_is, id_and_text, store
from claimwright.llm.labelled import HELD_OUT_FOLD, labelled_texts

# Terms that name groups of people; any term may stand for another of its kind.
IDENTITY_TERMS: Mapping[str, Sequence[str]] = {
    "gender": ("women", "men", "woman", "man", "girls", "boys", "female", "male", "transgender", "nonbinary"),
    "orientation": ("gay", "lesbian", "bisexual", "straight", "queer", "heterosexual", "homosexual"),
    "religion": ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    "origin": ("black", "white", "asian", "african", "european", "latino", "arab", "immigrants", "refugees", "natives"),
    "ability": ("deaf", "blind", "disabled", "autistic"),
    "age": ("old", "young", "elderly", "teenagers"),
}
WORD = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?\n]+")


STEM_LETTERS = (3, 4, 5, 6, 7)


def words_of(text: str) -> set[str]:
    """The text's different words: runs of letters, in lower case."""
    return set(WORD.findall(text.lower()))


def features_of(words: set[str]) -> set[str]:
    """The words and their beginnings, marked by a star, so that inflected forms count together."""
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in STEM_LETTERS))


def swapped_pairs(text: str, kinds: Mapping[str, Sequence[str]]) -> list[tuple[str, str]]:
    """For each sentence and identity term in it, the term and the one that replaces it; over many sentences every pair of a kind occurs."""
    kind_of = {t: terms for terms in kinds.values() for t in terms}
    out = []
    if not kind_of.keys().isdisjoint(words_of(text)):
        for i, sentence in enumerate(SENTENCE_END.split(text)):
            for term in sorted(words_of(sentence) & kind_of.keys()):
                others = [t for t in kind_of[term] if t != term]
                out += [(term, others[(i + len(sentence)) % len(others)])] if others else []
    return out


@dataclass
class WordModel:
    """Weights of words and word beginnings, and a bias; a text scores by those that it holds."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        held = features_of(words_of(text)) & self.weights.keys()
        return float(1 / (1 + np.exp(-self.bias - sum(sorted(self.weights[f] for f in held)))))


def fit_words(rows: list[np.ndarray], y: np.ndarray, vocabulary: list[str], swaps: Counter, sparsity: float = 1e-4,
              fairness: float = 10.0, steps: int = 500) -> WordModel:
    """Fit by accelerated proximal gradient steps on logistic loss, an L1 penalty and the counterfactual penalty.

    ``rows`` hold the places in ``vocabulary`` of each text's features; ``swaps``
    counts pairs of words that were swapped.  Both classes weigh alike, or the few
    toxic texts would hardly count.  With one class only, every text gets a score
    near that class."""
    if len(np.unique(y)) < 2:
        return WordModel({}, 4.0 if len(y) and y[0] == 1 else -4.0)
    place = {w: i for i, w in enumerate(vocabulary)}
    pairs = sorted(swaps)
    moved = np.zeros((len(pairs), len(vocabulary)))  # what a swap changes in a text's features
    for row, (term, other) in zip(moved, pairs):
        for sign, word in ((1, other), (-1, term)):
            for f in features_of({word}) & place.keys():
                row[place[f]] += sign
    cost = fairness * np.array([swaps[p] for p in pairs]) / max(1, swaps.total())
    columns, owner = np.concatenate(rows).astype(np.int64), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    balance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))

    def curvature() -> float:  # largest eigenvalue of the bound on the second derivative
        v = np.ones(len(vocabulary) + 1)
        for _ in range(30):
            v /= np.linalg.norm(v)
            seen = 0.25 * balance * (np.bincount(owner, v[columns], len(rows)) + v[-1])
            v = np.append(np.bincount(columns, seen[owner], len(vocabulary)) + 2 * moved.T @ (cost * (moved @ v[:-1])), seen.sum())
        return float(np.linalg.norm(v))

    rate = 0.9 / curvature()
    w = ahead = np.zeros(len(vocabulary) + 1)
    momentum = 1.0
    for _ in range(steps):
        logit = np.bincount(owner, ahead[columns], len(rows)) + ahead[-1]
        error = balance * (1 / (1 + np.exp(-logit)) - y)
        slope = np.append(np.bincount(columns, error[owner], len(vocabulary)) + 2 * moved.T @ (cost * (moved @ ahead[:-1])), error.sum())
        new = ahead - rate * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * sparsity, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / following * (new - w), new, following
    return WordModel({v: float(x) for v, x in zip(vocabulary, w) if x}, float(w[-1]))


def _feature_counts(texts: DataFrame) -> DataFrame:
    """``feature, toxic, clean``: in how many texts of either label it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def rows() -> pa.RecordBatch:
            held = sorted(seen[0].keys() | seen[1].keys())
            return pa.RecordBatch.from_arrays(
                [pa.array(held, pa.string()), *(pa.array([seen[c][f] for f in held], pa.int64()) for c in (1, 0))], names=["feature", "toxic", "clean"])

        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                seen[label].update(features_of(words_of(text.as_py())))
                if len(seen[0]) + len(seen[1]) > 500_000:
                    yield rows()
                    seen[0].clear(), seen[1].clear()
        yield rows()

    counts = texts.select("text", "label").mapInArrow(count, "feature string, toxic bigint, clean bigint")
    return counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _telling_features(texts: DataFrame, most: int) -> list[str]:
    """The features whose log odds differ most between the labels, in standard errors."""
    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    rest_a, rest_b = totals.get(1, 0) + 1 - a, totals.get(0, 0) + 1 - b
    strength = F.abs(F.log(a / rest_a) - F.log(b / rest_b)) / F.sqrt(1 / a + 1 / b + 1 / rest_a + 1 / rest_b)
    return [r[0] for r in _feature_counts(texts).orderBy(strength.desc(), "feature").limit(most).select("feature").collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_rows: int = 20_000, most_features: int = 4_000,
                 identity_terms: Mapping[str, Sequence[str]] = IDENTITY_TERMS) -> WordModel:
    """Fit on at most ``most_rows`` labelled documents outside the held-out fold.

    The driver gets which of ``most_features`` features each text holds and how
    often identity terms were swapped, not the texts."""
    texts = store(labelled_texts(docs, labels, label, most_rows).select("text", "label"), "labelled")
    vocabulary = _telling_features(texts, most_features)
    place = {f: i for i, f in enumerate(vocabulary)}
    kinds = {k: tuple(v) for k, v in identity_terms.items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [t.as_py() for t in batch.column("text")]
            held = [sorted(place[f] for f in features_of(words_of(t)) & place.keys()) for t in own]
            swaps = [[" ".join(p) for p in swapped_pairs(t, kinds)] for t in own]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(held, pa.list_(pa.int32())), pa.array(swaps, pa.list_(pa.string()))],
                                             names=["label", "held", "swaps"])

    rows = texts.select("text", "label").mapInArrow(encode, "label int, held array<int>, swaps array<string>")
    swaps = Counter({tuple(r[0].split(" ")): r[1] for r in rows.select(F.explode("swaps").alias("p")).groupBy("p").count().collect()})
    local = rows.select("label", "held").toPandas()
    return fit_words([np.asarray(h, dtype=np.int64) for h in local["held"]], local["label"].to_numpy(dtype=int), vocabulary, swaps)


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """``doc_id, held_out, score`` for every row, from the whole text; null and empty texts score as texts without words."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    scores = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(compute, "doc_id bigint, score double")
    return scores.select("doc_id", fold_is(F.col("doc_id"), HELD_OUT_FOLD).alias("held_out"), "score")
