"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has one bit for each bit of a 64-bit hash, set where over half
of a document's word shingles have it.  Documents whose fingerprints differ in
few bits belong together, also through others.

Fingerprints within radius r agree on all but r of any blocks they are cut
into.  Each distinct fingerprint therefore goes to one shard for every choice
of the blocks that may differ; two that are near meet in at least one shard.
A shard's fingerprints differ in the free blocks only, which bounds its size
whatever the data.  Inside a shard a BK-tree (children keyed by their integer
distance to the parent) finds those within the radius by following only the
edges that can lead to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.common import id_and_text, store
from claimwright.llm.components import connected_components

SEED = 42
_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words.

    A-Z count as lower case and only ASCII white space parts words.  A text with
    fewer words than a shingle has its whole word sequence as the only one."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(_hash, shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, mark, fingerprint`` (the 64 bits as a signed long) for every row; a null text counts as empty.

    ``mark`` is a hash of the text, which tells texts with the same id apart."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([fingerprint(str(text), shingle_words) for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), pa.array(own.view(np.int64))], names=["doc_id", "mark", "fingerprint"])

    texts = id_and_text(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("mark"))
    return texts.mapInArrow(compute, "doc_id bigint, mark bigint, fingerprint bigint")


class BKTree:
    """Fingerprints as nodes; a child hangs at the edge labelled with its distance to the parent."""

    def __init__(self) -> None:
        self.root: list | None = None

    def near(self, value: int, radius: int) -> list[int]:
        """All values within the radius."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            own, children = open_nodes.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                found.append(own)
            open_nodes += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found

    def add(self, value: int) -> None:
        """Insert a value that the tree doesn't hold."""
        node = self.root
        if node is None:
            self.root = [value, {}]
            return
        while (child := node[1].get(distance := (node[0] ^ value).bit_count())) is not None:
            node = child
        node[1][distance] = [value, {}]


def shard_links(values: Iterable[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all values of a shard which are within the radius, directly or through others: a spanning forest."""
    tree, group, links = BKTree(), {}, []

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for value in values:
        group[value] = value
        for other in tree.near(value, radius):
            if (a := top(other)) != (b := top(value)):
                group[b] = a
                links.append((other, value))
        tree.add(value)
    return links


def near_links(distinct: DataFrame, radius: int, blocks: int = 8) -> DataFrame:
    """``a, b``: pairs of fingerprints within the radius that connect whatever is connected.

    With 8 blocks and radius 2 a shard shares 48 bits, so it holds 65,536 fingerprints at most."""
    width = 64 // blocks
    block = (1 << width) - 1
    free = list(combinations(range(blocks), radius))

    def signed(x: int) -> int:
        return x - (1 << 64) if x >> 63 else x

    masks = [signed(~sum(block << width * i for i in group) & ((1 << 64) - 1)) for group in free]
    shards = distinct.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in masks))).alias("choice", "shared"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), dtype=np.int64)

        def links_of(rows: np.ndarray) -> pa.RecordBatch:
            edge = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            starts, stops = np.concatenate([[0], edge]), np.concatenate([edge, [rows.shape[1]]])
            found = [pair for a, b in zip(starts, stops) if b - a > 1 for pair in shard_links(rows[2, a:b].view(np.uint64).tolist(), radius)]
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("choice", "shared", "fingerprint")])], axis=1)
            if not rows.shape[1]:
                continue
            # the last shard may go on in the next batch
            last = int(np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))[-1:].sum() + 1) if (rows[0, 0], rows[1, 0]) != (rows[0, -1], rows[1, -1]) else 0
            if last:
                yield links_of(np.ascontiguousarray(rows[:, :last]))
            rest = np.ascontiguousarray(rows[:, last:])
        if rest.shape[1]:
            yield links_of(rest)

    return (shards.repartition("choice", "shared").sortWithinPartitions("choice", "shared", "fingerprint")
            .mapInArrow(link, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, mark, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``radius`` bits, the own one included; ids that are null are
    never the smallest.  Texts without words share fingerprint 0 and are linked
    like any others.  An empty table gives no row."""
    own = store(fingerprints(docs, shingle_words), "simhash")
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, radius), "a", "b")
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return own.join(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "mark", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Equal rows with the same id count as one document; rows without an id are
    kept unless another such row has the same text.  Where different texts share an
    id, only those go that have a near duplicate with a smaller one."""
    # stored, so that Spark knows how few rows go and needn't shuffle whole texts for them
    others = store(near_duplicates(docs, shingle_words, radius).where("component_id < doc_id").select("doc_id", "mark").distinct(), "near-duplicates")
    gone = (docs["doc_id"] == others["doc_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == others["mark"])
    return docs.join(others, gone, "left_anti").dropDuplicates(["doc_id", "text"])
