"""Pack documents into fixed token windows next to lexically similar ones.

Long documents first fill whole windows of their own.  What is left of each
document becomes the seed of a window or fills another seed's window: a BM25
inverted index over a shard of documents returns the unused neighbours of a
seed, best first, and they are placed until the window is full.  The last one
is cut and its rest stays unused for a later window, so windows carry no
padding; what remains at the end of a shard is written as sequences whose
lengths are powers of two.

Shards hold a bounded number of tokens and each task packs its own, so no
document moves between machines.  Document frequencies are counted over the
whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.common import id_and_text, store
from claimwright.llm.subwords import encoder, tokenizer_json

PIECE_COLUMNS = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
                 "sequence_id bigint, offset bigint, token_ids binary")
K1, B = 1.2, 0.75
SEEDS = 64  # scored together


def tokenize(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """``doc_id, token_ids``: ids of each whole text and the end id, as little-endian 32-bit numbers."""
    content = tokenizer_json(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end = encoder(content).encode, np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                rows = batch.slice(at, 1_000)
                ids = [encode_text(text) + end for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "token_ids"])

    texts = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    return texts.mapInArrow(encode, "doc_id bigint, token_ids binary")


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """For each token id, the number of documents that hold it; as long as the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("token_ids"):
                seen = np.unique(np.frombuffer(ids.as_buffer(), dtype="<u4"))
                if len(seen) and seen[-1] >= len(total):
                    total = np.concatenate([total, np.zeros(int(seen[-1]) + 1 - len(total), dtype=np.int64)])
                total[seen] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "docs"])

    rows = tokens.select("token_ids").mapInArrow(count, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    out = np.zeros(int(rows["term"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    out[rows["term"].to_numpy(dtype=np.int64)] = rows["docs"].to_numpy(dtype=np.int64)
    return out


class Bm25Shard:
    """An inverted index over the documents of one shard, searched by all terms of a document.

    Terms that at least a sixteenth of the documents hold have a weight for every
    document instead of a list, so that one matrix product adds them up for many seeds."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray):
        counts = [np.unique(x, return_counts=True) for x in docs]
        terms = np.concatenate([t for t, _ in counts])
        owners = np.repeat(np.arange(len(docs), dtype=np.int32), [len(t) for t, _ in counts])
        tf = np.concatenate([c for _, c in counts]).astype(np.float32)
        sizes = np.array([len(x) for x in docs], dtype=np.float32)
        weight = idf[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[owners] / sizes.mean()))
        self.queries = [t for t, _ in counts]
        by_term = np.argsort(terms, kind="stable")
        terms, self.owners, self.weight = terms[by_term], owners[by_term], weight[by_term]
        self.first = np.searchsorted(terms, np.arange(len(idf) + 1))
        self.n = len(docs)
        common = np.flatnonzero(16 * np.diff(self.first) >= self.n)
        self.column = np.full(len(idf), -1)
        self.column[common] = np.arange(len(common))
        self.common = np.zeros((len(common), self.n), dtype=np.float32)
        dense = self.column[terms] >= 0
        self.common[self.column[terms[dense]], self.owners[dense]] = self.weight[dense]

    def scores(self, seeds: np.ndarray) -> np.ndarray:
        """The BM25 score of every document for all terms of each seed, one row for each."""
        terms = np.concatenate([self.queries[s] for s in seeds])
        rows = np.repeat(np.arange(len(seeds)), [len(self.queries[s]) for s in seeds])
        column = self.column[terms]
        dense = column >= 0
        asked = np.zeros((len(seeds), len(self.common)), dtype=np.float32)
        asked[rows[dense], column[dense]] = 1
        terms, rows = terms[~dense], rows[~dense]
        first, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        listed = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        rest = np.bincount(np.repeat(rows * self.n, size) + self.owners[listed], self.weight[listed], minlength=len(seeds) * self.n)
        return asked @ self.common + rest.reshape(len(seeds), self.n).astype(np.float32)


def best_first(scores: np.ndarray, unused: np.ndarray, at_once: int = 64) -> Iterator[int]:
    """Unused documents that share a term with the seed, best score first, ties by position.

    A window seldom needs more than the first few, so the others are only sorted when it does."""
    scores = np.where(unused, scores, 0)
    least = np.partition(scores, -at_once)[-at_once] if len(scores) > at_once else 0
    for found in (np.flatnonzero((scores > 0) & (scores >= least)), np.flatnonzero((scores > 0) & (scores < least))):
        yield from found[np.argsort(-scores[found], kind="stable")].tolist()


def pack_shard(docs: list[np.ndarray], idf: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length); every token lies in exactly one piece."""
    sizes = np.array([len(x) for x in docs])
    sequences = [[(d, at, window)] for d, size in enumerate(sizes) for at in range(0, size - window + 1, window)]
    start = sizes // window * window
    unused = start < sizes
    index = Bm25Shard(docs, idf)
    last: list[tuple[int, int, int]] = []
    order, scores = np.argsort(start - sizes, kind="stable"), {}

    def others() -> Iterator[int]:  # any document will do when no neighbour is left
        yield from np.flatnonzero(unused).tolist()

    for place, seed in enumerate(order.tolist()):
        if not unused[seed]:
            continue
        if seed not in scores:  # score the next seeds together
            ahead = order[place:][unused[order[place:]]][:SEEDS]
            scores = dict(zip(ahead.tolist(), index.scores(ahead)))
        pieces, space = [(seed, int(start[seed]), int(sizes[seed] - start[seed]))], window - int(sizes[seed] - start[seed])
        unused[seed] = False
        for d in chain(best_first(scores[seed], unused), others()) if space else ():
            took = min(space, int(sizes[d] - start[d]))
            pieces.append((d, int(start[d]), took))
            start[d] += took
            space -= took
            unused[d] = start[d] < sizes[d]
            if not space:
                break
        if space:
            last = pieces
        else:
            sequences.append(pieces)
    # at most one window is short: cut it at powers of two, which need no padding
    total = sum(length for _, _, length in last)
    for bit in reversed(range(total.bit_length())):
        space, pieces = total & (1 << bit), []
        while space:
            d, at, length = last[0]
            took = min(space, length)
            pieces.append((d, at, took))
            last[0:1] = [(d, at + took, length - took)] if took < length else []
            space -= took
        if pieces:
            sequences.append(pieces)
    return sequences


def pack(docs: DataFrame, window: int = 2048, tokenizer_file: str | None = None, end_id: int = 1,
         shard_tokens: int = 4_000_000) -> DataFrame:
    """One row for each piece of a document: where its tokens lie in the document and in its sequence.

    A null or empty text is a document with only the end id; rows with the same
    id are packed as documents of their own; an empty table gives no row."""
    tokens = store(tokenize(docs, tokenizer_file, end_id), "packing-tokens")
    frequency = document_frequencies(tokens)
    n = tokens.count()
    idf = np.log1p((n - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)

    def pack_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32

        def packed(ids: list, arrays: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for pieces in pack_shard(arrays, idf, window):
                offset = 0
                for d, at, length in pieces:
                    rows.append((ids[d], at, length, len(arrays[d]), sequence, offset, arrays[d][at:at + length].tobytes()))
                    offset += length
                sequence += 1
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
            for at in range(0, len(rows), 2_000):
                columns = list(zip(*rows[at:at + 2_000]))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())], names=names)

        ids: list = []
        arrays: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), batch.column("token_ids")):
                ids.append(doc_id)
                arrays.append(np.frombuffer(own.as_py(), dtype="<u4"))
                held += len(arrays[-1])
                if held >= shard_tokens:
                    yield from packed(ids, arrays)
                    ids, arrays, held = [], [], 0
        if ids:
            yield from packed(ids, arrays)

    return tokens.mapInArrow(pack_part, PIECE_COLUMNS)
