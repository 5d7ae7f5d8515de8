"""Score texts with a causal self-attention model over subword ids.

Texts are encoded once and kept as subword ids, from which every later step reads
words too.  Everything counted is counted over all training texts: words, subwords
and which subword class follows which.  Attention weights learn from every window of
every training text: tasks train on their own texts from the same weights, and
what they changed is averaged before the next round.  Each text is then read in
overlapping windows that score every subword once.  A word's probability mixes
what the model gives its subwords with how often the whole word occurs.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimwright.llm.attention import AttentionModel, Parameters, classes_of, windows_of
from claimwright.llm.common import fold_is, id_and_text, store
from claimwright.llm.subwords import BEYOND_LATIN_1, RecentValues, byte_letters, tokenizer_json

HELD_OUT_FOLD = 1
LM_TOKENIZER = "byte_bpe_50k.json"
WINDOW, OVERLAP, ROWS = 48, 8, 256  # subwords of a window, those it shares with the one before, and windows scored at once
WORD, SUBWORD = 0, 1  # kinds of counts
GROUP, NEVER = 128, -1e4  # ranks in a group, and the log weight of a place that no subword has
PART_CLASSES = 16  # classes of a part at most
HELD_COUNTS = 2_000_000  # words or pairs that a task gathers before it counts them
ROUNDS, RATE = 4, 2e-2
TASK_SUBWORDS = 1_000_000  # fewer give a training task too few steps
HELD_WINDOWS = 65_536  # windows that a task gathers before it learns from them in random order
BATCH = 64  # windows that a step learns from, where there are few
BLOCK = 64  # rows of weights that are averaged together


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


class Subwords:
    """Subword ids of words, each encoded with the blank before it, so that a text's ids tell its words.

    A text's end has an id of its own, ``end``, the first one after the vocabulary."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.end = self.tokenizer.get_vocab_size()
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.marks = RecentValues(self._model_ids, 20_000)

    def of(self, word: bytes) -> list[int]:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(punctuation)
        # the tokenizer parts letters from the marks behind them, and Latin-1 letters go to its model as they are
        if letters.isalpha() and not BEYOND_LATIN_1.search(letters):
            own = self._model_ids(self.letters[32] + (letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.letters)))
            return own + self.marks[text[len(letters):]] if letters != text else own
        return self.tokenizer.encode(" " + text, add_special_tokens=False).ids

    def _model_ids(self, piece: str) -> list[int]:
        return [t.id for t in self.model.tokenize(piece)]

    def openers(self) -> np.ndarray:
        """For each id, whether it begins a word: it starts with the blank, or is the text's end."""
        out = np.zeros(self.end + 1, dtype=bool)
        out[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(self.letters[32])] + [self.end]] = True
        return out


@lru_cache(maxsize=1)
def _ids_of_words(content: str) -> tuple[RecentValues, bytes]:
    """Ids of words and of a text's end as bytes; a reused worker keeps the words it has seen."""
    subwords = Subwords(content)
    return RecentValues(lambda word: array("I", subwords.of(word)).tobytes(), 400_000), array("I", [subwords.end]).tobytes()


def _encode(texts: DataFrame, content: str) -> DataFrame:
    """``row, doc_id, ids``: a number for each row, and the subword ids of its whole text and its end."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, end), row = _ids_of_words(content), TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                own = [b"".join(map(ids.__getitem__, words_of(text.as_py()))) + end for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(own))), part.column("doc_id"), pa.array(own, pa.binary())], names=["row", "doc_id", "ids"])
                row += len(own)

    return texts.mapInArrow(encode, "row bigint, doc_id bigint, ids binary")


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(own.as_buffer(), dtype="<u4") for own in batch.column("ids"))


def word_keys(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's ids and their places in the word, as signed numbers."""
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids)))
    mixed = (ids.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.add.reduceat(mixed ^ (mixed >> np.uint64(31)), starts).view(np.int64)


def _counts(encoded: DataFrame, openers: np.ndarray) -> DataFrame:
    """``kind, key, n``: how often each word, by its key, and each subword occurs, text ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, dtype=np.int32)), pa.array(keys), pa.array(n)], names=["kind", "key", "n"])

        pieces, words, held = np.zeros(len(openers), dtype=np.int64), [np.zeros(0, dtype=np.int64)], 0
        for batch in batches:
            for ids in _ids(batch):
                np.add.at(pieces, ids, 1)
                words.append(word_keys(ids, np.flatnonzero(openers[ids])))
                held += len(words[-1])
                if held > HELD_COUNTS:
                    yield rows(WORD, *np.unique(np.concatenate(words), return_counts=True))
                    words, held = words[:1], 0
        yield rows(WORD, *np.unique(np.concatenate(words), return_counts=True))
        seen = np.flatnonzero(pieces)
        yield rows(SUBWORD, seen, pieces[seen])

    return encoded.select("ids").mapInArrow(count, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


@dataclass
class Ranks:
    """Each subword's rank: the text's end, then the most frequent ones, then the others.

    Among either, those that begin a word come first, and each kind is by frequency.

    Subwords that no training text holds share the last rank.  The model never
    predicts it; together they weigh as much as the subwords seen once, and
    ``unseen`` is the natural log of each one's part, ``seen`` that of the rest.
    ``within`` has the log weights of the ranks of each group.  A group holds either
    subwords that begin a word or others, and ``opening`` tells which classes begin one.
    ``parts`` has the first class of each part, whose classes are of one kind too."""

    of: np.ndarray
    within: np.ndarray
    classes: int
    seen: float
    unseen: float
    opening: np.ndarray
    parts: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, single: int, openers: np.ndarray) -> Ranks:
        """``counts`` by id; the last one is the text's end.  The first ``single`` ranks are in no group."""
        end = len(counts) - 1
        ranked = np.argsort(-counts[:end], kind="stable")
        ranked = np.concatenate([[end], ranked[counts[ranked] > 0]])
        alone, others = ranked[:single], ranked[single:]
        alone = alone[np.argsort(~openers[alone], kind="stable")]
        begin, go_on = others[openers[others]], others[~openers[others]]
        opening_groups = -(-len(begin) // GROUP)
        rest = len(alone) + opening_groups * GROUP
        of = np.full(end + 1, rest + len(go_on), dtype=np.uint32)  # the last rank, for subwords without one
        for first, own in ((0, alone), (len(alone), begin), (rest, go_on)):
            of[own] = np.arange(first, first + len(own))
        groups = opening_groups + len(go_on) // GROUP + 1
        weights = np.zeros(groups * GROUP)
        weights[of[others] - len(alone)] = counts[others]
        weights = weights.reshape(groups, GROUP)
        within = np.where(weights > 0, np.log(np.maximum(weights, 1) / np.maximum(1, weights.sum(axis=1, keepdims=True))), NEVER)
        missing = len(counts) - len(ranked)
        share = min(0.5, max(0.5, (counts == 1).sum()) / max(1, counts.sum())) if missing else 0.0
        opening = np.concatenate([openers[alone], np.arange(groups) < opening_groups])
        parts = [0]
        for n in range(1, len(opening)):
            if opening[n] != opening[n - 1] or n - parts[-1] == PART_CLASSES:
                parts.append(n)
        return cls(of, within, len(alone) + groups, float(np.log1p(-share)), float(np.log(share / missing)) if missing else 0.0, opening, np.array(parts))

    def sequence(self, ids: np.ndarray) -> np.ndarray:
        """Ranks of a text between two ends."""
        return np.concatenate([self.of[-1:], self.of[ids]])


def word_chances(logs: np.ndarray, opens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The model's probability of each word of a text, given that a word begins there.

    That is the chance of its subwords and of another word after them, divided by that
    of any word.  So the words that can stand in one place share a probability of one,
    and ``the`` doesn't get what belongs to ``there``.  Nothing follows the text's end."""
    return np.exp(np.add.reduceat(logs, starts)) * np.append(opens[starts[1:]], 1) / opens[starts]


def score_subwords(texts: Iterable[np.ndarray], ranks: Ranks, model: AttentionModel) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its ids, the log probability of each one, and the chance that a word begins there.

    Windows of short texts are scored together."""
    held, n = [], 0

    def scored() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        windows, once = (np.concatenate([own[i] for _, own in held]) for i in range(2))
        logs, opens = map(np.concatenate, zip(*(model.log_probabilities(windows[a:a + ROWS], once[a:a + ROWS], ranks.opening) for a in range(0, len(windows), ROWS))))
        ends = np.cumsum([len(ids) for ids, _ in held])[:-1]
        return zip([ids for ids, _ in held], np.split(logs, ends), np.split(opens, ends))

    for ids in texts:
        held.append((ids, windows_of(ranks.sequence(ids), WINDOW, OVERLAP)))
        n += len(held[-1][1][0])
        if n >= 4 * ROWS:
            yield from scored()
            held, n = [], 0
    if held:
        yield from scored()


def _followers(encoded: DataFrame, ranks: Ranks) -> np.ndarray:
    """How often each class follows each other one over all texts."""
    size = ranks.classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, pairs, held = np.zeros(size * size, dtype=np.int64), [np.zeros(0, dtype=np.int64)], 0
        for batch in batches:
            for ids in _ids(batch):
                own = classes_of(ranks.sequence(ids), *ranks.within.shape, size).astype(np.int64)
                pairs.append(own[:-1] * size + own[1:])
                held += len(pairs[-1])
                if held > HELD_COUNTS:
                    total += np.bincount(np.concatenate(pairs), minlength=size * size)
                    pairs, held = pairs[:1], 0
        total += np.bincount(np.concatenate(pairs), minlength=size * size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    rows = encoded.select("ids").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[rows["pair"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=float)
    return out.reshape(size, size)


def _changes(before: Parameters, after: Parameters, n: int) -> Iterator[tuple[str, int, bytes]]:
    """Blocks of changed weights times ``n``; each row ends with ``n`` if it changed, else 0."""
    for name, old in before.items():
        change = after[name] - old
        rows = np.column_stack([change, change.any(axis=1)]).astype(np.float32) * np.float32(n)
        for at in range(0, len(rows), BLOCK):
            if rows[at:at + BLOCK, -1].any():
                yield name, at, rows[at:at + BLOCK].tobytes()


def _block_rows(blocks: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([b[i] for b in blocks], k) for i, k in enumerate((pa.string(), pa.int32(), pa.binary()))], names=["name", "at", "rows"])


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for name, at, rows in zip(*(batch.column(i) for i in range(3))):
            key, own = (name.as_py(), at.as_py()), np.frombuffer(rows.as_buffer(), dtype=np.float32)
            total[key] = total[key] + own if key in total else own.astype(float)
    yield _block_rows([(*key, rows.astype(np.float32).tobytes()) for key, rows in total.items()])


def _train(encoded: DataFrame, ranks: Ranks, model: AttentionModel, subwords: int, least_steps: int) -> None:
    """Fit the attention weights on all windows of all texts.

    Each round takes other texts.  A row of weights becomes the mean over the tasks
    that changed it, so what few tasks have seen isn't thinned out by the others.
    Texts that one task can learn from alone need one round."""
    tasks = max(1, subwords // TASK_SUBWORDS)
    rounds = ROUNDS if tasks > 1 else 1
    for turn in range(rounds):
        rates = RATE * (1 - turn / rounds), RATE * (1 - (turn + 1) / rounds)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, held, n, seen = model.with_weights({k: v.copy() for k, v in model.p.items()}), [], 0, 0

            def take() -> None:
                rows, counts = (np.concatenate(x) for x in zip(*held))
                own.train(rows, counts, least_steps if tasks == 1 else 1, BATCH if tasks == 1 else 4 * BATCH, rates)

            for batch in batches:
                for ids in _ids(batch):
                    held.append(windows_of(ranks.sequence(ids), WINDOW, OVERLAP))
                    n += len(held[-1][0])
                    if n >= HELD_WINDOWS:
                        take()
                        held, n, seen = [], 0, seen + n
            if held:
                take()
            yield _block_rows(list(_changes(model.p, own.p, seen + n)))

        changes = encoded.where(F.col("row") % rounds == turn).select("ids").coalesce(tasks).mapInArrow(learn, "name string, at int, rows binary")
        summed = changes.repartition("name", "at").mapInArrow(_sum_blocks, "name string, at int, rows binary").toPandas()
        new = {k: v.copy() for k, v in model.p.items()}
        for name, at, rows in summed.itertuples(index=False):
            own = np.frombuffer(rows, dtype=np.float32).reshape(-1, new[name].shape[1] + 1)
            new[name][at:at + len(own)] += own[:, :-1] / np.maximum(own[:, -1:], 1)
        model.p = new


def score_texts(docs: DataFrame, tokenizer_file: str | None = None, classes: int = 256, known_share: float = 0.4,
                least_steps: int = 300, common_words: int = 300_000) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Tokens are a text's words and its end.  The held-out fold takes no part in
    training.  ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over the
    tokens, ``score`` is the model's log10 probability of the text; a null text
    counts as empty.  ``common_words`` bounds the word counts sent to every task;
    the counts of all other words are joined."""
    content = tokenizer_json(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], LM_TOKENIZER))
    subwords = Subwords(content)
    openers = subwords.openers()
    encoded = store(_encode(id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("bigint")), content), "subword-ids")
    training = encoded.where(~fold_is(F.col("doc_id"), HELD_OUT_FOLD) & F.col("doc_id").isNotNull())
    counts = store(_counts(training, openers), "word-counts")
    words = counts.where(f"kind = {WORD}").select("key", "n")
    n_all, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pieces, of_piece = counts.where(f"kind = {SUBWORD}").select("key", "n").toPandas(), np.zeros(len(openers), dtype=np.int64)
    of_piece[pieces["key"].to_numpy(dtype=np.int64)] = pieces["n"].to_numpy(dtype=np.int64)
    ranks = Ranks.fit(of_piece, classes - 1, openers)
    follows = _followers(training, ranks)
    alone = (follows.sum(axis=0) + 0.1) / (follows.sum() + 0.1 * ranks.classes)
    model = AttentionModel.new(np.log((follows + 5 * alone) / (follows.sum(axis=1, keepdims=True) + 5)), WINDOW, within=ranks.within, parts=ranks.parts)
    missing = of_piece == 0
    # the chance that a word begins, beside what the model says: subwords without a rank begin one too
    unseen_opens = np.exp(ranks.unseen) * (missing & openers).sum() if missing.any() else 0.0
    model.p["embed"][ranks.of[missing]] = 0  # no text teaches anything about them
    _train(training, ranks, model, int(of_piece.sum()), least_steps)
    common = words.orderBy(F.desc("n"), "key").limit(common_words).toPandas().sort_values("key")
    # a last entry that no word reaches keeps the search inside the array
    known = np.append(common["key"].to_numpy(dtype=np.int64), np.iinfo(np.int64).max)
    known_n = np.append(common["n"].to_numpy(dtype=np.int64), 0)
    base_total = n_all + 0.5 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, keys_left, shares_left = [], [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
            for ids, logs, opens in score_subwords(_ids(batch), ranks, model):
                starts = np.flatnonzero(openers[ids])
                logs = np.where(missing[ids], ranks.unseen, logs + ranks.seen)
                share = word_chances(logs, opens * np.exp(ranks.seen) + unseen_opens, starts) * (1 - known_share)
                keys = word_keys(ids, starts)
                at = np.searchsorted(known, keys)
                n = np.where(known[at] == keys, known_n[at], 0)
                common = n > 0
                mixed = np.log10(np.maximum(share[common] + known_share * n[common] / max(1, n_all), 1e-300)).sum()
                out.append((len(keys), int(common.sum()), float(np.log10((n[common] + 0.5) / base_total).sum()), float(mixed)))
                keys_left.append(keys[~common])
                shares_left.append(share[~common])
            others = pa.ListArray.from_arrays(
                pa.array(np.cumsum([len(k) for k in keys_left]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(np.concatenate(keys_left)), pa.array(np.concatenate(shares_left))], names=["key", "share"]))
            figures = [pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 4, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *figures, others], names=["row", "doc_id", "n_tokens", "n_common", "base", "mixed", "others"])

    scored = store(encoded.mapInArrow(score, "row bigint, doc_id bigint, n_tokens bigint, n_common bigint, base double, mixed double, others array<struct<key:bigint,share:double>>"), "text-scores")
    n = F.coalesce("n", F.lit(0))
    others = (scored.select("row", F.explode("others").alias("o")).select("row", "o.key", "o.share").join(words, "key", "left").groupBy("row")
              .agg(F.count("n").alias("known"), F.sum(F.log10((n + 0.5) / base_total)).alias("more_base"),
                   F.sum(F.log10(F.greatest(F.col("share") + known_share * n / max(1, n_all), F.lit(1e-300)))).alias("more")))
    zero = F.lit(0.0)
    return scored.join(others, "row", "left").select(
        "doc_id", fold_is(F.col("doc_id"), HELD_OUT_FOLD).alias("held_out"), "n_tokens", (F.col("n_common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"), (F.col("mixed") + F.coalesce("more", zero)).alias("score"))
