"""Labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.common import fold_is, id_and_text

HELD_OUT_FOLD = 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most_rows`` labelled documents outside the held-out fold.

    Which ones are taken depends on a hash of the id alone.  Null labels and ids
    are left out; a document labelled twice has its higher label.  The bound
    makes it safe to send the chosen ids to every task, so texts don't move."""
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label is not null")
              .where(~fold_is(F.col("doc_id"), HELD_OUT_FOLD)).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id")
