"""Format conversations as training text with Spark expressions only.

A conversation's turns are collected, sorted and joined to one text:

    <|im_start|>role
    text<|im_end|>

Adjacent turns of one role share a block, in which ``<|im_next|>`` parts their
texts.  Control strings inside roles and texts are escaped reversibly: between
``<`` and ``|`` stands one more backslash than in the original, so ``<|`` only
ever begins a control string.  Loss spans mark the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role is a single line: its backslashes and line ends are written as ``\\\\`` and ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    # the escaped backslashes part the line ends from backslashes followed by an n
    parts = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for every conversation.

    Turns are ordered by turn, then role, then text; null turns come first and
    a null role or text counts as empty.  Equal rows are turns of their own, and
    rows without a ``conv_id`` form one conversation.  ``loss_spans`` are start and end
    (code points, end exclusive) of the assistant's escaped texts in ``formatted``.
    A conversation's turns meet in one task, as its text is one value."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    last = F.size("turns") - 1

    def piece(t: Column, i: Column) -> Column:
        follows = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        followed = (i < last) & (F.get("turns", i + 1)["role"] == t["role"])
        return F.struct(
            F.when(follows, F.lit(NEXT)).otherwise(F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"))).alias("before"),
            escape(t["text"]).alias("text"),
            F.when(followed, F.lit("")).otherwise(F.lit(END + "\n")).alias("after"),
            (t["role"] == LEARNED_ROLE).alias("learned"))

    pieces = collected.select("conv_id", F.transform("turns", piece).alias("pieces"))
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.char_length(p["before"]) + F.char_length(p["text"]) + F.char_length(p["after"])).alias("at"),
            F.when(p["learned"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.char_length(p["before"])).alias("start"),
                (acc["at"] + F.char_length(p["before"]) + F.char_length(p["text"])).alias("end")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    formatted = F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "")
    return pieces.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: an array of ``role, text``."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda block, i: i > 0)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.char_length(role) + 2, F.char_length(block) - F.char_length(role) - 1 - len(END + "\n"))
        return F.transform(F.split(body, r"<\|im_next\|>", -1), lambda t: F.struct(_unescape_role(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
