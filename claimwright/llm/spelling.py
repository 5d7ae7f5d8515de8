"""Group spelling variants: link each word to a far more frequent one that differs by one letter.

Only words that are near some other word matter, and few generated edits are words.
So all words go into Bloom filters, one for each length, which are sent to every
task.  A task generates the deletions and replacements of its words and probes the
filters; only edits that they hold are shuffled, to a join with the vocabulary
that removes the false positives.  Insertions are the deletions of longer words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.common import id_and_text, store

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))  # of words in which A-Z are lowered
HELD_WORDS = 500_000  # distinct words that a task gathers before it passes their counts on
BASE, MIXER = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd numbers for 64-bit hashes
PROBE_BITS = 5
EDITS = 500_000  # edits generated at once


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` for every word of at least so many letters and occurrences in all whole texts."""
    run = re.compile(f"(?<![{LETTERS}])[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        held: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                held.update(run.findall(text.as_buffer().to_pybytes().lower().decode("utf-8", "replace")))
                if len(held) >= HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return id_and_text(docs).select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, BASE, dtype=np.uint64))


def _mixed(sums: np.ndarray) -> np.ndarray:
    """The 64-bit hash of words from the sums of their letters times the powers of their places."""
    out = (sums ^ (sums >> np.uint64(32))) * np.uint64(MIXER)
    return out ^ (out >> np.uint64(29))


def _place_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's block of 64 bits and the bits that it sets there."""
    bits = np.zeros_like(hashes)
    for i in range(PROBE_BITS):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def bloom_filters(vocabulary: DataFrame, word_bits: int = 24, most_bytes: int = 32 << 20) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for the words of each length.

    Together they take ``word_bits`` for each word and never more than about ``most_bytes``: a larger
    vocabulary gets denser filters, which let more edits through to the exact join."""
    lengths = {r.length: r.n for r in vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    word_bits = min(word_bits, 8 * most_bytes / max(1, sum(lengths.values())))
    blocks = {length: int(n * word_bits / 64) + 1 for length, n in lengths.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, words in _by_length(batch.column("word").to_pylist()):
                at, bits = _place_and_bits(_mixed(_letters(words) @ _powers(length)), blocks[length])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), length)), pa.array(at.astype(np.int64)), pa.array(bits.view(np.int64))], names=["length", "block", "bits"])

    set_bits = vocabulary.select("word").mapInArrow(place, "length bigint, block bigint, bits bigint").groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {length: np.zeros(n, dtype=np.uint64) for length, n in blocks.items()}
    for length, own in set_bits.groupby("length"):
        filters[int(length)][own["block"].to_numpy(dtype=np.int64)] = own["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return filters


def _by_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    yield from groups.items()


def probable_edits(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[str, str]]:
    """Words of one length, each with the deletions and replacements that the filters hold.

    A replacement puts a later letter in, as the other word of the pair finds the
    same pair by an earlier one.  Of equal letters in a row only the first is deleted."""
    length = len(words[0])
    letters, powers = _letters(words), _powers(length)
    terms = letters * powers
    whole = terms.sum(axis=1, dtype=np.uint64)

    def held(sums: np.ndarray, size: int) -> np.ndarray:
        at, bits = _place_and_bits(_mixed(sums), len(filters[size]))
        return filters[size][at] & bits == bits

    if length in filters:
        for letter in LETTERS:
            new = np.uint64(ord(letter))
            rows, places = np.nonzero(letters < new)
            found = held(whole[rows] + (new - letters[rows, places]) * powers[places], length)
            for row, at in zip(rows[found].tolist(), places[found].tolist()):
                yield words[row], words[row][:at] + letter + words[row][at + 1:]
    if length - 1 in filters:
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        # letters behind the deleted one move to the place before theirs
        moved = letters[:, 1:] * powers[:-1]
        after = np.zeros_like(letters)
        after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        first = np.ones(letters.shape, dtype=bool)
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        rows, places = np.nonzero(first)
        found = held(before[rows, places] + after[rows, places], length - 1)
        for row, at in zip(rows[found].tolist(), places[found].tolist()):
            yield words[row], words[row][:at] + words[row][at + 1:]


def near_words(vocabulary: DataFrame, **filter_options: int) -> DataFrame:
    """``word, n, near, near_n``: every pair of words that differ by one inserted, deleted or replaced letter, both ways."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(bloom_filters(vocabulary, **filter_options))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = dict(zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()))
            for length, words in _by_length(list(count)):
                step = max(1, EDITS // length)
                for a in range(0, len(words), step):
                    pairs = list(probable_edits(words[a:a + step], filters.value))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([w for w, _ in pairs], pa.string()), pa.array([count[w] for w, _ in pairs], pa.int64()), pa.array([e for _, e in pairs], pa.string())],
                        names=["word", "n", "near"])

    edits = vocabulary.select("word", "n").mapInArrow(probe, "word string, n bigint, near string")
    pairs = edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form: the last of the forms of forms.

    Each form is more frequent than its word, so no chain comes back.  Every pass
    doubles the steps taken, and passes end when none leads further."""
    roots = store(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = store(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    A word's form is its most frequent near word (ties: the first by code points), if that
    occurs at least ``times`` as often, else null; its root is where the forms lead.  Words are runs of
    basic and accented Latin letters (U+00C0 to U+00FF).  Null and empty texts hold none, equal rows count
    each, and an empty table gives no row."""
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    vocabulary = store(count_words(docs, least_length, least_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    linked = vocabulary.join(best, "word", "left")
    frequent = -F.col("best.less") >= times * F.col("n")
    found = store(linked.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
