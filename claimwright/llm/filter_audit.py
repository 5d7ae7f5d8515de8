"""Audit how text filters overlap, and what each removes wherever it stands in their order.

A table-driven transducer reads each text's UTF-8 bytes once.  It has two states,
between words and inside one, and emits a set of events for every byte: a word
begins or ends, a capital, a code point, a symbol.  The spans of the words go into
a hash table that compares the bytes behind equal hashes, so its size is the exact
number of distinct words.

What a document fails becomes a bit mask.  Documents are then counted by mask, and
every order of the filters is worked out from these few counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"  # short, repetitive, shouting, symbols, copy
COPY = 1 << FILTERS.index("E")
SPACES, SYMBOLS = b"\x20\x09\x0a\x0b\x0c\x0d", b"#$%&*|"
BETWEEN, INSIDE = 0, 1
BEGIN, END, CAPITAL, POINT, SYMBOL = (1 << i for i in range(5))


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The next state by byte, and the emitted events by state and byte.

    Every byte leads to the same state from either one, so the states of a whole
    text come from one look-up."""
    byte = np.arange(256)
    following = np.where(np.isin(byte, list(SPACES)), BETWEEN, INSIDE).astype(np.uint8)
    always = (CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z"))) + POINT * ((byte & 0xC0) != 0x80)
              + SYMBOL * np.isin(byte, list(SYMBOLS)))
    emitted = np.stack([always + BEGIN * (following == INSIDE), always + END * (following == BETWEEN)])
    return following, emitted.astype(np.uint8)


NEXT, EMITTED = _tables()
EVENTS = np.arange(32)


def text_counts(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a UTF-8 text."""
    own = np.frombuffer(data, dtype=np.uint8)
    after = NEXT[own]
    before = np.concatenate([[np.uint8(BETWEEN)], after[:-1]]) if len(own) else after
    events = EMITTED[before, own]
    total = np.bincount(events, minlength=len(EVENTS))
    begins, ends = np.flatnonzero(events & BEGIN).tolist(), np.flatnonzero(events & END).tolist()
    if len(ends) < len(begins):
        ends.append(len(own))
    table = {data[a:b] for a, b in zip(begins, ends)}
    capitals, points, symbols = (int(total[EVENTS & e > 0].sum()) for e in (CAPITAL, POINT, SYMBOL))
    return len(begins), len(table), capitals, points, symbols


def failures(data: bytes) -> int:
    """Bits of the filters that a text fails by itself; the filter of copies needs the other texts."""
    words, distinct, capitals, points, symbols = text_counts(data)
    failed = (words < 100, 100 * distinct < 80 * words, 100 * capitals > 10 * points, symbols > 0)
    return sum(1 << i for i, f in enumerate(failed) if f)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_buffer() for x in batch.column("text")]
        masks = [failures(x.to_pybytes()) for x in texts]
        digests = [hashlib.blake2b(x, digest_size=16).digest() for x in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
                                         names=["doc_id", "part", "failed", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, good, toxic, failed, n``: documents by what they fail, ``failed`` with one bit for each filter.

    Equal texts fail the same filters, so copies are counted in groups and a text
    that fills a third of the table is one row for each part and label.  A copy is
    a document whose text a smaller id has too; rows without an id are none, and
    nothing is a copy of them.  Rows that share an id and a text are no copies of each other."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    read = texts.mapInArrow(_read, "doc_id bigint, part string, failed int, digest binary")
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    by_text = ["digest", "part", "failed", "good", "toxic"]
    rows = (read.join(known, "doc_id", "left").select("doc_id", "digest", "part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
            .groupBy("doc_id", *by_text).agg(F.count("*").alias("n")))
    groups = rows.groupBy(*by_text).agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
                                        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("no_id"))
    # a window holds one row for each part and label of a text
    first_of_all = F.min("first").over(Window.partitionBy("digest"))
    groups = groups.withColumn("originals", F.col("no_id") + F.when(F.col("first") == first_of_all, F.col("n_first")).otherwise(0))
    split = F.array(F.struct(F.col("failed"), F.col("originals").alias("n")),
                    F.struct(F.col("failed").bitwiseOR(COPY).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))
    return (groups.select("part", "good", "toxic", F.explode(split).alias("s"))
            .groupBy("part", "good", "toxic", "s.failed").agg(F.sum("s.n").alias("n")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (language; null: empty), order of the filters and step.

    ``kept`` documents are left after the step, ``removed`` go in it, ``redundant``
    ones fail its filter but went before, and ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are removed documents with these labels;
    repeated label rows count as set where one of them is.  ``shapley`` is what the
    filter removes in all orders together.  Steps that remove nothing have rows too;
    an empty table gives none.  A null text is empty."""
    def bits(letters: Column) -> Column:
        return sum(F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS))

    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    order, step = F.col("filter_order"), F.col("step")
    counts = (failure_counts(docs, labels).withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
              .withColumns({"filter": F.substring(order, step, F.lit(1)), "before": bits(F.substring(order, F.lit(1), step - 1))})
              .withColumn("own", bits(F.col("filter"))))
    failed, own, before = F.col("failed"), F.col("own"), F.col("before")
    fails, gone = failed.bitwiseAND(own) > 0, failed.bitwiseAND(before) > 0
    removed = fails & ~gone

    def count(which: Column, name: str) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name)

    by_step = (counts.groupBy("part", "filter_order", "step", "filter")
               .agg(count(~fails & ~gone, "kept"), count(removed, "removed"), count(fails & gone, "redundant"), count(failed == own, "unique_fails"),
                    count(removed & F.col("good"), "good_lost"), count(removed & F.col("toxic"), "toxic_lost")))
    in_all = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return by_step.withColumn("shapley", in_all).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
