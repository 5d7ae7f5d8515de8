"""Token ids as Parquet files that can be read selectively.

Each row is one document: its id, token count and a list column of token ids.
The list is dictionary encoded (a few ten thousand different ids), the numbers
beside it are delta encoded, and row groups and pages are small enough that
the page index lets a reader fetch the tokens of a few documents, or only the
counts, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.llm.common import id_and_text
from claimwright.llm.subwords import encoder, tokenizer_json

FILE_COLUMNS = "doc_id bigint, part int, part_start bigint, n_tokens bigint, token_ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 1,
                      row_group_bytes: int = 32 << 20, page_rows: int = 2_000) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    A null text counts as empty (only the end id).  Rows without an id come
    first; rows with equal ids are ordered by text.  ``path`` must be new."""
    content = tokenizer_json(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end = encoder(content).encode, np.array([end_id], dtype="<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                rows = batch.slice(at, 1_000)
                ids = [encode_text(text) + end for text in rows.column("text").to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                stops = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], stops]).astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), part, dtype=np.int32)),
                     pa.array(before + stops - sizes), pa.array(sizes), lists],
                    names=["doc_id", "part", "part_start", "n_tokens", "token_ids"])
                before += int(stops[-1])

    ordered = (id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("bigint"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, FILE_COLUMNS).write
     .option("compression", "zstd")
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#token_ids.list.element", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids``; ``start`` counts the ids of all documents before this one."""
    files = spark.read.schema(FILE_COLUMNS).parquet(path)
    # one row for each written part, so the running total and the broadcast stay small
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = parts.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("before"))
    return files.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "token_ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the CRC-32 of each document's ids as little-endian 32-bit numbers."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            stops, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(stops[:-1], stops[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksum, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
