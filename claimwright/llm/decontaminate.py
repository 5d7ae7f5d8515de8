"""Find passages of benchmark items in documents.

Windows as long as a benchmark item get a SimHash fingerprint over their
weighted word shingles.  An index over blocks of the items' fingerprints finds
every item within the radius: a fingerprint within r bits differs in at most
r // blocks bits of some block, so looking up all values that near in each
block misses none.  The exact weighted similarity of the shingles then decides.

A window that is similar enough shares at least one shingle with its item, so
only places where a document holds a shingle of an item start a window.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.common import id_and_text, store

WORD = re.compile(r"\w+")
BLOCKS, BLOCK_BITS = 4, 16
MATCH_COLUMNS = "doc_id bigint, item_id bigint, start int, end int, similarity double"


class _WordHashes(dict):
    """64-bit hashes of lower-case words, kept for the words seen lately."""

    def __missing__(self, word: str) -> int:
        own = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        if len(self) >= 200_000:
            self.clear()
        if len(word) <= 64:
            self[word] = own
        return own


_word_hashes = _WordHashes()


def shingle_hashes(words: list[str], shingle_words: int) -> np.ndarray:
    """One hash for each run of ``shingle_words`` words; fewer words have none."""
    own = np.fromiter(map(_word_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    n = len(own) - shingle_words + 1
    if n <= 0:
        return own[:0]
    out = np.zeros(n, dtype=np.uint64)
    for i in range(shingle_words):
        out = (out ^ own[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def simhash(weights: Counter) -> int:
    """Weighted SimHash: a bit is set where the shingles that have it weigh more than half."""
    hashes = np.fromiter(weights, dtype="<u8", count=len(weights))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    heavy = 2 * (np.fromiter(weights.values(), dtype=np.int64) @ bits) > sum(weights.values())
    return int(np.packbits(heavy, bitorder="little").view("<u8")[0])


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two shingle counts."""
    shared = sum(min(n, b[s]) for s, n in a.items())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


class ItemIndex:
    """Benchmark items by shingle, and by blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, radius: int):
        self.k, self.ids, self.sizes, self.weights = shingle_words, [], [], []
        places: dict[int, list[tuple[int, int]]] = {}
        for item_id, text in items:
            words = WORD.findall(text.lower())
            hashes = shingle_hashes(words, shingle_words).tolist()
            if not hashes:
                continue
            for at, h in enumerate(hashes):
                places.setdefault(h, []).append((at, len(words)))
            self.ids.append(item_id)
            self.sizes.append(len(words))
            self.weights.append(Counter(hashes))
        self.places = {h: sorted(set(own)) for h, own in places.items()}
        self.shingles = np.sort(np.fromiter(self.places, dtype=np.uint64, count=len(self.places)))
        self.prints = np.array([simhash(w) for w in self.weights], dtype=np.uint64)
        self.radius = radius
        self.flips = np.array([sum(1 << b for b in c) for n in range(radius // BLOCKS + 1) for c in combinations(range(BLOCK_BITS), n)], dtype=np.uint64)
        values = [self._block(self.prints, i) for i in range(BLOCKS)]
        self.order = [np.argsort(v, kind="stable") for v in values]
        self.first = [np.searchsorted(v[o], np.arange((1 << BLOCK_BITS) + 1)) for v, o in zip(values, self.order)]

    @staticmethod
    def _block(prints: np.ndarray, i: int) -> np.ndarray:
        return prints >> np.uint64(BLOCK_BITS * i) & np.uint64((1 << BLOCK_BITS) - 1)

    def near(self, fingerprint: int) -> list[int]:
        """Places of all items within the radius of the fingerprint."""
        own, found = np.array([fingerprint], dtype=np.uint64), set()
        for i in range(BLOCKS):
            values = (self._block(own, i) ^ self.flips).astype(np.int64)
            starts, stops = self.first[i][values], self.first[i][values + 1]
            for a, b in zip(starts[held := stops > starts], stops[held]):
                found.update(self.order[i][a:b].tolist())
        return sorted(i for i in found if (int(self.prints[i]) ^ fingerprint).bit_count() <= self.radius)

    def matches(self, text: str, least: float) -> list[tuple[int, int, int, float]]:
        """Every passage of an item: item id, start and end in code points, similarity.

        Of windows that overlap, the most similar one counts for an item."""
        lower = text.lower()
        hashes = shingle_hashes(WORD.findall(lower), self.k)
        if not len(hashes) or not len(self.shingles):
            return []
        at = np.searchsorted(self.shingles, hashes)
        hits = np.flatnonzero(self.shingles[np.minimum(at, len(self.shingles) - 1)] == hashes)
        if not len(hits):
            return []
        n_words = len(hashes) + self.k - 1
        windows = {(max(0, min(p - i, n_words - size)), size) for p in hits.tolist() for i, size in self.places[int(hashes[p])]}
        found: dict[int, list[tuple[float, int, int]]] = {}
        for start, size in windows:
            own = Counter(hashes[start:start + size - self.k + 1].tolist())
            for i in self.near(simhash(own)):
                alike = similarity(own, self.weights[i])
                if alike >= least:
                    found.setdefault(i, []).append((-alike, start, start + size))
        if not found:
            return []
        # places refer to the text as given; lower-casing may change its length
        spans = [m.span() for m in WORD.finditer(text if len(lower) == len(text) else lower)]
        out = []
        for i, own in sorted(found.items()):
            taken: list[tuple[int, int]] = []
            for alike, start, end in sorted(own):
                if all(end <= a or start >= b for a, b in taken):
                    taken.append((start, end))
                    out.append((self.ids[i], spans[start][0], spans[min(end, len(spans)) - 1][1], -alike))
        return out


def _parts(rows: Iterator, part_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """Items in lists whose texts take about ``part_bytes`` at most."""
    part, held = [], 0
    for row in rows:
        part.append((row[0], row[1]))
        held += len(row[1])
        if held >= part_bytes:
            yield sorted(part)
            part, held = [], 0
    if part:
        yield sorted(part)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, least: float = 0.8,
                            radius: int = 23, part_bytes: int = 32 << 20) -> DataFrame:
    """``doc_id, item_id, start, end, similarity``: every passage of a document that holds a copy or light edit of an item.

    Words count in lower case, without punctuation.  Items with fewer words than
    a shingle can't be told from chance and match nothing, as do null texts.
    Items that are equal are all reported.  Each task holds items of about ``part_bytes``;
    a larger benchmark is searched in parts, each in a pass of its own over the documents."""
    rows = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text is not null and item_id is not null").toLocalIterator()
    texts = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    parts = [texts.mapInArrow(_search(items, shingle_words, least, radius), MATCH_COLUMNS) for items in _parts(rows, part_bytes)]
    return reduce(DataFrame.union, parts) if parts else texts.select("doc_id").where("false").selectExpr("doc_id", "doc_id as item_id", "0 as start", "0 as end", "0d as similarity")


def _search(items: list[tuple[int, str]], shingle_words: int, least: float, radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, shingle_words, radius)
        for batch in batches:
            found = [(doc_id, *m) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")) for m in index.matches(text.as_py(), least)]
            columns = list(zip(*found)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "item_id", "start", "end", "similarity"])

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; null texts and rows without an id are kept."""
    # stored, so that Spark knows how few rows go and needn't shuffle whole texts for them
    found = store(find_benchmark_passages(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti")
