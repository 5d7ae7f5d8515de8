"""Write documents in a random order into shards of equal row counts.

The shuffle takes two passes.  The first scatters rows by a seeded hash into as many
buckets as it takes for each to fit into a task's memory.  The second runs a
Fisher-Yates shuffle over each bucket and writes its rows where they belong in
the whole order: bucket after bucket, cut into shards whose row counts differ by
one at most.  The order depends on the seed and the rows, not on how the table is
partitioned or which tasks ran twice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_BYTES = 16  # counted for each row beside its text


def _shuffle(seed: int, shards: int, first: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Orders a bucket's rows and numbers them; ``first`` holds each bucket's place in the whole order and the number of all rows."""
    total = int(first[-1])

    def shuffle(bucket: pa.Table) -> pa.Table:
        number = bucket.column("bucket")[0].as_py()
        # tasks receive rows in any order: start from one that only the rows decide
        ordered = bucket.select(["mark", "doc_id", "size"]).append_column("row", pa.array(np.arange(len(bucket)))).sort_by(
            [("mark", "ascending"), ("doc_id", "ascending"), ("size", "ascending")]).column("row").to_numpy()
        order = ordered.copy()
        np.random.default_rng([seed, number]).shuffle(order)
        place = int(first[number]) + np.arange(len(order))
        shard = ((place + 1) * shards - 1) // total
        out = bucket.select(["doc_id", "text", "size"]).take(pa.array(order))
        return out.append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(place - shard * total // shards))

    return shuffle


def write_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 7, bucket_bytes: int = 32 << 20) -> None:
    """Write ``doc_id, text, size, slot`` as Parquet files under ``shard=<number>`` folders of a new folder.

    ``size`` is the UTF-8 length of the text and 16, ``slot`` the row's place in its
    shard.  A null text stays null and counts as empty.  Rows that share an id but not
    a text are rows of their own; rows equal in both share a bucket.  A bucket outgrows
    ``bucket_bytes`` only by chance or through a single long text.  With fewer rows than
    shards some shards have no folder; an empty table leaves no rows."""
    text = F.col("text")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text, (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint").alias("size"),
                       F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), text).alias("mark"))
    held = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = max(shards, -(-held // bucket_bytes))  # so that all shards can be written at once
    scattered = rows.withColumn("bucket", F.pmod("mark", F.lit(buckets)).cast("int"))
    # eight bytes for each bucket, so a millionth of the data at most
    counted = scattered.groupBy("bucket").count().toPandas()
    first = np.zeros(buckets + 1, dtype=np.int64)
    first[counted["bucket"].to_numpy(dtype=np.int64) + 1] = counted["count"].to_numpy(dtype=np.int64)
    shuffled = scattered.groupBy("bucket").applyInArrow(_shuffle(seed, shards, np.cumsum(first)), "doc_id bigint, text string, size bigint, shard int, slot bigint")
    # the files keep the shuffled order
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """All rows of written shards; ``slot`` gives their order within a shard."""
    return spark.read.schema("doc_id bigint, text string, size bigint, slot bigint, shard int").parquet(path)
