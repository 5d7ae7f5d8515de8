"""A small causal self-attention model in numpy.

It predicts the next subword in steps.  The most frequent subwords are classes of
their own; the others are parted into groups, each a class.  The first step chooses
among parts of the classes, the second among the classes of that part, and the third
tells the members of a group apart, so a subword is weighed against few others.
Every step reads the context, in which every subword has its own embedding.  Attention
over the window adds to what the last class alone says about the next one.

Subwords are numbered by rank, the most frequent first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]
BLOCK, PART = 1_024, 256  # places that are weighed at once, and windows whose slopes are found at once


def classes_of(ranks: np.ndarray, groups: int, size: int, classes: int) -> np.ndarray:
    """Each rank's class: the last ``groups`` of all classes hold ``size`` ranks each, the others one."""
    single = classes - groups
    return np.where(ranks < single, ranks, single + (ranks.astype(np.int64) - single) // size)


def windows_of(classes: np.ndarray, size: int, overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over a sequence and which of their targets count, so that each one counts once.

    Row i holds ``size + 1`` classes from ``i * (size - overlap)`` on; the last
    row is filled up with zeros.  All but the first row use ``overlap`` places
    only as context."""
    step = size - overlap
    rows = max(1, -(-(len(classes) - 1 - overlap) // step))
    padded = np.zeros((rows - 1) * step + size + 1, dtype=classes.dtype)
    padded[:len(classes)] = classes
    out = np.lib.stride_tricks.sliding_window_view(padded, size + 1)[::step]
    target = np.arange(1, size + 1) + step * np.arange(rows)[:, None]
    counts = target < len(classes)
    counts[1:, :overlap] = False
    return out, counts


def _beside(h: np.ndarray, seen: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What stands at these places of all windows in the one array and in the other."""
    return np.concatenate([a.reshape(-1, a.shape[-1]).take(places, axis=0) for a in (h, seen)], axis=1)


def _ascending(ranks: np.ndarray) -> np.ndarray:
    """Places in ascending order of rank; short numbers are sorted without comparisons."""
    return np.argsort(ranks.astype(np.uint16) if ranks.size and ranks.max() < 65_536 else ranks, kind="stable")


class Step(NamedTuple):
    """A choice that some places make: its kind, the first column or row of its weights, the places, these weights,
    where in ``chances`` the chosen ones are, their logits, and all chances but for a factor of each place, and their sums."""

    kind: str
    first: int
    at: slice
    weights: np.ndarray
    place: np.ndarray
    right: np.ndarray
    chances: np.ndarray
    total: np.ndarray


@dataclass
class AttentionModel:
    """Parameters by name, log probabilities of each class after each other, and of each group's members without context.

    ``parts`` has the first class of each part; without it, all classes are one part."""

    p: Parameters
    after: np.ndarray
    within: np.ndarray
    parts: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=np.int64))

    def __post_init__(self) -> None:
        self.class_of = classes_of(np.arange(len(self.after) - len(self.within) + self.within.size), *self.within.shape, len(self.after)).astype(np.int32)
        self.after_by_part = [np.ascontiguousarray(own) for own in np.split(self.after, self.parts[1:], axis=1)]
        self.parts_after = np.log(np.add.reduceat(np.exp(self.after), self.parts, axis=1))

    @classmethod
    def new(cls, after: np.ndarray, size: int, width: int = 24, seed: int = 1, within: np.ndarray | None = None, parts: np.ndarray | None = None) -> AttentionModel:
        rng, n = np.random.default_rng(seed), len(after)
        within = np.zeros((0, 1)) if within is None else within
        scale = {"embed": (n - len(within) + within.size, width), "place": (size, width), "query": (width, width)}
        p = {k: (rng.normal(size=s) * (0.3 if k in ("embed", "place") else width**-0.5)).astype(np.float32) for k, s in scale.items()}
        p |= {"out": np.zeros((width, n), np.float32), "mix": np.zeros((width, n), np.float32)}
        if len(within):
            p["member"] = np.zeros((within.size, 2 * width), np.float32)
        if parts is None:
            return cls(p, after.astype(np.float32), within.astype(np.float32))
        p["part"] = np.zeros((2 * width, len(parts)), np.float32)
        return cls(p, after.astype(np.float32), within.astype(np.float32), parts)

    def with_weights(self, p: Parameters) -> AttentionModel:
        return AttentionModel(p, self.after, self.within, self.parts)

    def _steps(self, context: np.ndarray, last: np.ndarray, following: np.ndarray) -> Iterator[Step]:
        """All choices that lead to the following ranks, which are in ascending order.

        Ranks in ascending order stand part by part and group by group, so no step has to gather its places."""
        classes = self.class_of[following]

        def step(kind: str, first: int, start: int, stop: int, weights: np.ndarray, numbers: np.ndarray, least: int, known: np.ndarray) -> Iterator[Step]:
            for at in range(start, stop, BLOCK):
                own = slice(at, min(at + BLOCK, stop))
                logits = context[own] @ weights
                logits += known.take(last[own], axis=0) if kind != "member" else known
                place = np.arange(-least, logits.size - least, logits.shape[1])
                place += numbers[own]
                right = logits.ravel().take(place)
                if max(right.max(), -right.min()) > 60 or logits.max() > 80:  # keeps the sum of exponentials finite
                    most = logits.max(axis=1)
                    logits -= most[:, None]
                    right -= most
                chances = np.exp(logits, out=logits)
                yield Step(kind, first, own, weights, place, right, chances, chances @ np.ones(chances.shape[1], chances.dtype))

        if len(self.parts) > 1:
            yield from step("part", 0, 0, len(context), self.p["part"], np.searchsorted(self.parts, classes, "right"), 1, self.parts_after)
        both, ends = np.concatenate([self.p["out"], self.p["mix"]]), np.searchsorted(classes, [*self.parts, len(self.after)])
        for n, first in enumerate(self.parts.tolist()):
            known = self.after_by_part[n]
            if known.shape[1] > 1:
                yield from step("class", first, ends[n], ends[n + 1], both[:, first:first + known.shape[1]], classes, first, known)
        single, size = len(self.after) - len(self.within), self.within.shape[1]
        ends = np.searchsorted(classes, np.arange(single, len(self.after) + 1))
        for n in np.flatnonzero(np.diff(ends)).tolist():
            first = n * size
            yield from step("member", first, ends[n], ends[n + 1], self.p["member"][first:first + size].T, following, single + first, self.within[n])

    def _hidden(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Embeddings, queries (scaled), weights of the places before each one, their sums, and what attention sees.

        Embeddings are their own keys and values: with one head, ``query`` can hold the product of the two
        matrices that would make queries and keys, and the weights of what is seen that of the values.
        Weights aren't divided by their sums: it is less work to divide what they weigh."""
        p = self.p
        h = p["embed"].take(x, axis=0)
        h += p["place"][:x.shape[1]]
        q = (h.reshape(-1, h.shape[2]) @ (p["query"] * h.dtype.type(h.shape[2]**-0.5))).reshape(h.shape)
        weights = q @ h.transpose(0, 2, 1)
        # no place sees a later one; the bounds keep the exponentials finite
        if weights.size and max(weights.max(), -weights.min()) > 80:
            np.clip(weights, -80, 80, out=weights)
        np.exp(weights, out=weights)
        weights *= np.tri(x.shape[1], dtype=weights.dtype)
        sums = (weights.reshape(-1, x.shape[1]) @ np.ones(x.shape[1], weights.dtype)).reshape(*x.shape, 1)
        seen = weights @ h
        seen /= sums
        return h, q, weights, sums, seen

    def log_probabilities(self, rows: np.ndarray, wanted: np.ndarray | None = None, marked: np.ndarray | None = None) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each row's next subwords given those before, in one batch.

        With ``wanted``, one flat array of those where it is true; the others are only context.
        With ``marked``, a number for each class that is the same throughout a part if there are
        several, also the chance that a marked class follows there."""
        x, y = rows[:, :-1], rows[:, 1:]
        h, *_, seen = self._hidden(x)
        own = np.arange(y.size) if wanted is None else np.flatnonzero(wanted)
        order = _ascending(y.ravel()[own])
        own = own[order]
        sums, opens, marks_by = np.zeros(len(own), h.dtype), np.zeros(len(own), h.dtype), "class"
        if marked is not None and len(self.parts) > 1:
            marked, marks_by = marked[self.parts], "part"
        for step in self._steps(_beside(h, seen, own), self.class_of[x.ravel()[own]], y.ravel()[own]):
            sums[step.at] += step.right - np.log(step.total)
            if marked is not None and step.kind == marks_by:
                opens[step.at] = step.chances @ marked[step.first:step.first + step.chances.shape[1]].astype(h.dtype) / step.total
        out = np.empty_like(sums)
        out[order] = sums
        out = out.reshape(y.shape) if wanted is None else out
        if marked is None:
            return out
        chances = np.empty_like(opens)
        chances[order] = opens
        return out, chances

    def slopes(self, rows: np.ndarray, counts: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """By name, the rows of weights that these windows use and the slopes there of the mean loss over the targets that count.

        They are summed over parts of the windows, so that what a part needs stays in a processor's cache."""
        x, share = rows[:, :-1].astype(np.int64), self.p["embed"].dtype.type(1 / max(1, counts.sum()))
        g = {name: np.zeros_like(own) for name, own in self.p.items() if name not in ("embed", "member")}
        members: dict[int, np.ndarray] = {}
        d_h = np.concatenate([self._add_slopes(x[at:at + PART], rows[at:at + PART, 1:].astype(np.int64), counts[at:at + PART], share, g, members) for at in range(0, len(rows), PART)])
        g["place"][:x.shape[1]] = d_h.sum(axis=0)
        out = {name: (np.arange(len(own)), own) for name, own in g.items()}
        order = _ascending(x.ravel())
        used = x.ravel()[order]
        first = np.flatnonzero(np.diff(used, prepend=-1))
        out["embed"] = used[first], np.add.reduceat(d_h.reshape(-1, d_h.shape[2]).take(order, axis=0), first)
        if members:
            out["member"] = tuple(np.concatenate(part) for part in zip(*((np.arange(at, at + len(own)), own) for at, own in sorted(members.items()))))
        return out

    def _add_slopes(self, x: np.ndarray, y: np.ndarray, counts: np.ndarray, share: np.floating, g: Parameters, members: dict[int, np.ndarray]) -> np.ndarray:
        """Add the slopes of some windows to ``g`` and, by the first row of each group, to ``members``; returns those of the embeddings."""
        p = self.p
        h, q, weights, sums, seen = self._hidden(x)
        width, targets = h.shape[2], np.flatnonzero(counts)
        targets = targets[_ascending(y.ravel()[targets])]
        context = _beside(h, seen, targets)
        d_context = np.zeros((len(context) + 1, 2 * width), h.dtype)  # the last row is for places without a target
        for step in self._steps(context, self.class_of[x.ravel()[targets]], y.ravel()[targets]):
            # slopes of the loss by logit
            error, at, first = step.chances, step.at, step.first
            error *= (share / step.total)[:, None]
            error.ravel()[step.place] -= share
            d_context[at] += error @ step.weights.T
            if step.kind == "member":
                slope = error.T @ context[at]
                members[first] = members[first] + slope if first in members else slope
                continue
            slope = context[at].T @ error
            if step.kind == "part":
                g["part"] += slope
            else:
                g["out"][:, first:first + slope.shape[1]] += slope[:width]
                g["mix"][:, first:first + slope.shape[1]] += slope[width:]
        row = np.full(x.size, len(targets))
        row[targets] = np.arange(len(targets))
        d_h, d_seen = (own.take(row, axis=0).reshape(h.shape) for own in (d_context[:, :width], d_context[:, width:]))
        d_seen /= sums
        d_scores = d_seen @ h.transpose(0, 2, 1)
        d_scores -= np.einsum("rpw,rpw->rp", d_seen, seen)[:, :, None]
        d_scores *= weights
        d_q = (d_scores @ h).reshape(-1, width)
        d_h += d_scores.transpose(0, 2, 1) @ q
        d_h += weights.transpose(0, 2, 1) @ d_seen
        scale = h.dtype.type(width**-0.5)
        g["query"] += (h.reshape(-1, width).T @ d_q) * scale
        d_h += (d_q @ (p["query"].T * scale)).reshape(h.shape)
        return d_h

    def train(self, rows: np.ndarray, counts: np.ndarray, least_steps: int = 1, batch: int = 64, rates: tuple[float, float] = (4e-3, 0.0), seed: int = 0) -> None:
        """Adam over all windows, again and again until there were enough steps; the step size goes from the first rate to the last."""
        rng = np.random.default_rng(seed)
        passes = -(-least_steps * batch // max(1, len(rows)))
        order = np.concatenate([rng.permutation(len(rows)) for _ in range(max(1, passes))])
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        steps = -(-len(order) // batch)
        for t in range(steps):
            own = order[t * batch:(t + 1) * batch]
            rate = rates[0] + (rates[1] - rates[0]) * t / steps
            # rows that no window of the batch uses stay as they are
            for k, (used, g) in self.slopes(rows[own], counts[own]).items():
                at = slice(None) if len(used) == len(self.p[k]) else used
                m, s = mean[k][at], square[k][at]
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                now = np.sqrt(s / (1 - 0.99**(t + 1)))
                now += 1e-8
                np.divide(m, now, out=now)
                now *= rate / (1 - 0.9**(t + 1))
                self.p[k][at] -= now
                mean[k][at], square[k][at] = m, s
