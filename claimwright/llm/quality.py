"""Quality scores from document statistics by quadratic discriminant analysis.

Each text gives a few statistics that need no vocabulary: how much of it is
symbols, capitals, digits or repeated words, how long its words and lines are.
Each is mapped to a normal score by its rank among the labelled texts.  Both
classes have a normal density with their own covariance, shrunk towards the
pooled one and the identity; a text's score compares its two log densities,
whose Mahalanobis terms come from Cholesky factors computed once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.common import fold_is, id_and_text
from claimwright.llm.labelled import HELD_OUT_FOLD, labelled_texts

KEPT_SCORE = 0.3  # texts that score less are rejected
SYMBOL = re.compile(r"[^\w\s.,;:'\"()-]")
LETTER_RUN = re.compile(r"[^\W\d_]+")
STATISTICS = ("size", "symbols", "capitals", "digits", "word_length", "adjacent_repeats", "variety", "commonest", "line_words", "repeated_lines", "short_words", "stops")


def statistics(text: str) -> list[float]:
    """The statistics of a whole text, in the order of ``STATISTICS``; all zero without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    counts: dict[str, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    lines = text.split("\n")
    size = len(text)
    letters = sum(map(len, LETTER_RUN.findall(text))) or 1
    return [
        np.log1p(size), len(SYMBOL.findall(text)) / n, sum(map(str.isupper, text)) / letters, sum(map(str.isdigit, text)) / size,
        letters / n, sum(map(str.__eq__, words, words[1:])) / n, np.log(len(counts)) / np.log(n + 1), max(counts.values()) / n,
        np.log(n / len(lines) + 1), 1 - len(set(lines)) / len(lines), sum(len(w) < 4 for w in words) / n, text.count(".") / n]


@dataclass
class QuadraticDiscriminant:
    """Fitted densities: rank knots of each statistic, and mean, inverse Cholesky factor and log weight of each class."""

    knots: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray
    scale: float = 1.0

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrinkage: float = 0.1, ridge: float = 0.05, knots: int = 200) -> QuadraticDiscriminant:
        """Rows of statistics and their labels 0 or 1.  With one class only, or no row, every score is that class's share."""
        if len(np.unique(y)) < 2:
            width = x.shape[1]
            share = (float(y.mean()) if len(y) else 0.5) * 0.998 + 0.001
            return cls(np.zeros((knots, width)), np.zeros((2, width)), np.zeros((2, width, width)), np.log([1 - share, share]))
        out = cls(np.quantile(x, np.linspace(0, 1, knots), axis=0), np.empty(0), np.empty(0), np.empty(0))
        z = out.transform(x)
        own = [z[y == c] for c in (0, 1)]
        means = np.array([g.mean(axis=0) for g in own])
        centred = [g - m for g, m in zip(own, means)]
        pooled = sum(c.T @ c for c in centred) / len(z)
        factors = [np.linalg.cholesky((1 - ridge) * ((1 - shrinkage) * c.T @ c / len(c) + shrinkage * pooled) + ridge * np.eye(z.shape[1])) for c in centred]
        out.means, out.whiten = means, np.array([np.linalg.inv(f) for f in factors])
        out.offsets = np.array([np.log(len(g) / len(z)) - np.log(np.diag(f)).sum() for g, f in zip(own, factors)])
        out.scale = out._calibrated(z, y)
        return out

    def transform(self, x: np.ndarray) -> np.ndarray:
        """Normal scores of the ranks; equal values get the middle of their ranks."""
        n, z = len(self.knots), np.empty(x.shape)
        score = np.array([NormalDist().inv_cdf((i + 1) / (2 * n + 2)) for i in range(2 * n + 1)])
        for j in range(x.shape[1]):
            low, high = (np.searchsorted(self.knots[:, j], x[:, j], side=s) for s in ("left", "right"))
            z[:, j] = score[low + high]
        return z

    def _difference(self, z: np.ndarray) -> np.ndarray:
        logs = [o - 0.5 * ((z - m) @ w.T)**2 @ np.ones(z.shape[1]) for m, w, o in zip(self.means, self.whiten, self.offsets)]
        return logs[1] - logs[0]

    def _calibrated(self, z: np.ndarray, y: np.ndarray) -> float:
        """Statistics aren't independent normals, so densities are too sure: the factor on their difference that fits the labels best."""
        d, sign = self._difference(z), 2 * y - 1
        factors = np.geomspace(0.02, 1, 40)
        return float(factors[np.argmin([np.logaddexp(0, -sign * f * d).mean() for f in factors])])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self._difference(self.transform(x)), -700, 700)))


def _with_statistics(texts: DataFrame, keep: str, kind: str) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(rows, pa.list_(pa.float64()))], names=[keep, "x"])

    return texts.select(keep, "text").mapInArrow(compute, f"{keep} {kind}, x array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 20_000) -> QuadraticDiscriminant:
    """Fit on at most ``most_rows`` labelled documents outside the held-out fold; only their statistics reach the driver."""
    rows = _with_statistics(labelled_texts(docs, labels, label, most_rows), "label", "int").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    return QuadraticDiscriminant.fit(x, rows["label"].to_numpy(dtype=int))


def score_quality(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``doc_id, held_out, score`` for every row, from the whole text; null and empty texts are scored as texts without words."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column("text")]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    scores = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(compute, "doc_id bigint, score double")
    return scores.select("doc_id", fold_is(F.col("doc_id"), HELD_OUT_FOLD).alias("held_out"), "score")


def drop_low_quality(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``docs`` without the rows whose text scores below ``KEPT_SCORE``, all columns unchanged."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py() or "") for t in batch.column("text")]).reshape(-1, len(STATISTICS))
            yield batch.filter(pa.array(model.score(x) >= KEPT_SCORE))

    return docs.mapInArrow(keep, docs.schema)
