"""Nearest vectors by inner product over shifted space-filling curves.

Vectors are projected to a few dimensions in several random ways, each shifted
by a random offset, and put in Hilbert order.  Spark range-partitions every
ordering.  A query looks at the window around its own place in each ordering;
what the windows hold is merged and ranked by the exact inner product.

How wide windows must be depends on how clustered the data are.  It is measured:
for a bounded sample of queries the true neighbours are found by comparing them
with every vector, and the window is the smallest that holds the wanted share
of them in at least one ordering.

Equal vectors are one point with its smallest ids, since no more can be among
the nearest, so many copies of a vector don't crowd a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.llm.common import store

CELL = 4_096  # points compared at once
BATCH = 65_536  # places of an ordering whose queries are compared at once
FOUND = "array<struct<away:double,id:bigint>>"


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of non-negative integers below 2**bits (Skilling's transform)."""
    x = places.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            on = x[i] >> level & 1 == 1
            swapped = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


@dataclass
class Orderings:
    """Random projections with the range and shift that map vectors onto each curve's grid."""

    axes: np.ndarray
    low: np.ndarray
    scale: np.ndarray
    bits: int

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int, dimensions: int, seed: int) -> Orderings:
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        dimensions = min(dimensions, width)
        axes = np.stack([np.linalg.qr(rng.normal(size=(width, dimensions)))[0] for _ in range(curves)])
        spread = np.einsum("nd,cdk->cnk", sample, axes)
        low, high = spread.min(axis=1), spread.max(axis=1)
        size = np.maximum(high - low, 1e-12)
        # the data fill two thirds of the grid; the random shift moves the curve's cell borders between orderings
        return cls(axes, low - size * rng.random(low.shape) / 2, 1 / (1.5 * size), min(16, 60 // dimensions))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One row of curve positions for each ordering."""
        most = (1 << self.bits) - 1
        spread = (np.einsum("nd,cdk->cnk", vectors, self.axes) - self.low[:, None]) * self.scale[:, None]
        return np.stack([hilbert_keys((np.clip(own, 0, 1) * most).astype(np.int64), self.bits) for own in spread])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(column).to_numpy()
    return values.reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` without null ids and vectors that are null, zero, hold null or non-finite components, or differ in length from most."""
    sizes = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    fine = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    return (vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") == (sizes["n"] if sizes else 0))).where(fine))


def _points(vectors: DataFrame, most_ids: int) -> DataFrame:
    """One row for each different vector: ``point`` (its smallest id), ``ids`` (its smallest ids), ``vector``."""
    first = vectors.withColumn("copy", F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("copy") <= most_ids)
    return first.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).select(F.col("ids")[0].alias("point"), "ids", "vector")


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: list[list[int]], k: int) -> list[list[dict]]:
    """For each query, the ``k`` nearest ids by exact inner product, ties to the smaller id; ``away`` is the negated product."""
    rough, out = queries @ vectors.T, []
    for query, row in zip(queries, rough):
        held = np.argpartition(-row, k + 8)[:k + 8] if len(row) > k + 8 else np.arange(len(row))
        if len(row) > k + 8:  # all that tie with the last one, too
            held = np.flatnonzero(row >= row[held].min() - 1e-12)
        exact = (vectors[held] * query).sum(axis=1)
        out.append([{"away": a, "id": i} for a, i in sorted((-float(e), i) for e, h in zip(exact, held) for i in ids[h])[:k]])
    return out


def _merged(found: Column, k: int) -> Column:
    return F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list(found)))), 1, k)


def _true_neighbours(points: DataFrame, sample: list, k: int) -> DataFrame:
    """``query, found`` for a few sample points, compared with every vector."""
    ids, matrix = [r["point"] for r in sample], np.array([r["vector"] for r in sample])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _nearest(matrix, _matrix(batch.column("vector")), [[i] for i in batch.column("point").to_pylist()], k)
                yield pa.RecordBatch.from_pydict({"query": ids, "found": found}, schema=pa.schema(
                    [("query", pa.int64()), ("found", pa.list_(pa.struct([("away", pa.float64()), ("id", pa.int64())])))]))

    return points.select("point", "vector").mapInArrow(search, f"query bigint, found {FOUND}").groupBy("query").agg(_merged(F.col("found"), k).alias("found"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, curves: int = 8, dimensions: int = 6, recall: float = 0.95,
                       sample_rows: int = 10_000, sample_queries: int = 200, seed: int = 7) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest other rows of each query row, nearest first.

    ``is_query`` is a condition on ``vec_id``.  ``score`` is the exact inner
    product; equal scores go to the smaller id.  Unusable vectors take no part,
    and equal rows count once.  ``sample_rows`` vectors set the grids and
    ``sample_queries`` points the window width for the wanted ``recall``."""
    usable = store(usable_vectors(vectors), "vectors")
    points = store(_points(usable, k + 1), "points")
    queries = usable.where(is_query).distinct().join(points.select("vector", "point"), "vector").select("vec_id", "point")
    by_hash = (F.xxhash64("point"), "point")
    sample = [r["vector"] for r in points.orderBy(*by_hash).limit(sample_rows).select("vector").collect()]
    if not sample:
        return usable.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    orderings = Orderings.fit(np.array(sample), curves, dimensions, seed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for curve, keys in enumerate(orderings.keys(_matrix(batch.column("vector")))):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), curve, dtype=np.int32)), pa.array(keys), *(batch.column(c) for c in ("point", "ids", "vector"))],
                                                     names=["curve", "key", "point", "ids", "vector"])

    order = ("curve", "key", "point")
    placed = store(points.select("point", "ids", "vector").mapInArrow(place, "curve int, key bigint, point bigint, ids array<bigint>, vector array<double>")
                   .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "orderings")
    # one row for each part of an ordering turns places within parts into places in the ordering
    part = F.shiftright("at", 33).alias("part")
    parts = placed.groupBy("curve", part).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.partitionBy("curve").orderBy("part")) - F.col("n")
    ranked = placed.withColumn("part", part).join(F.broadcast(parts.select("curve", "part", (before - F.col("first")).alias("shift"))), ["curve", "part"]).withColumn("place", F.col("at") + F.col("shift"))

    true = _true_neighbours(points, points.orderBy(*by_hash).limit(sample_queries).select("point", "vector").collect(), k + 1).collect()
    wanted = sorted({f["id"] for r in true for f in r["found"]} | {r["query"] for r in true})
    places = np.zeros((curves, len(wanted)), dtype=np.int64)
    at = {p: i for i, p in enumerate(wanted)}
    for r in ranked.where(F.col("point").isin(wanted)).select("curve", "point", "place").collect():
        places[r["curve"], at[r["point"]]] = r["place"]
    apart = [np.abs(places[:, at[r["query"]]] - places[:, at[f["id"]]]).min() for r in true for f in r["found"] if f["id"] != r["query"]]
    reach = int(np.quantile(apart, recall, method="higher")) + 1 if apart else 1

    asked = queries.select("point").distinct()
    cell_start = F.floor(F.col("place") / CELL) * CELL
    held = ranked.select("curve", F.floor(F.col("place") / CELL).alias("cell"), F.explode(F.sequence(
        F.floor(F.greatest(cell_start - reach, F.lit(0)) / BATCH), F.floor((cell_start + CELL + reach) / BATCH))).alias("batch"), "point", "ids", "vector", F.lit(False).alias("asks"))
    looking = ranked.join(asked, "point", "left_semi").select("curve", F.explode(F.sequence(
        F.floor(F.greatest(F.col("place") - reach, F.lit(0)) / CELL), F.floor((F.col("place") + reach) / CELL))).alias("cell"),
        F.floor(F.col("place") / BATCH).alias("batch"), "point", F.array().cast("array<bigint>").alias("ids"), "vector", F.lit(True).alias("asks"))

    def search(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks").to_numpy()
        own, others = cell.filter(pa.array(asks)), cell.filter(pa.array(~asks))
        found = _nearest(_matrix(own.column("vector")), _matrix(others.column("vector")), others.column("ids").to_pylist(), k + 1) if len(own) and len(others) else []
        return pa.Table.from_pydict({"point": own.column("point").to_pylist() if found else [], "found": found}, schema=pa.schema(
            [("point", pa.int64()), ("found", pa.list_(pa.struct([("away", pa.float64()), ("id", pa.int64())])))]))

    near = held.union(looking).groupBy("curve", "cell", "batch").applyInArrow(search, f"point bigint, found {FOUND}")
    merged = near.groupBy("point").agg(_merged(F.col("found"), k + 1).alias("found"))
    own = F.slice(F.filter("found", lambda f: f["id"] != F.col("vec_id")), 1, k)
    return (queries.join(merged, "point").select(F.col("vec_id").alias("query_id"), F.posexplode(own).alias("rank", "f"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("f.id").alias("vec_id"), (-F.col("f.away")).alias("score")))
