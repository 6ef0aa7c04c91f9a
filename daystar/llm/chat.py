"""Chat formatting: one training text per conversation, with a loss mask.

Turns are sorted, adjacent turns of one role share a header, and everything is
joined by Spark expressions:

    <|im_start|>user
    first text<|im_next|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Control strings inside texts are escaped by one more bar after ``<|`` and come
back exactly.  The mask covers each assistant text and nothing between them.

A null role or text counts as empty.  Turns of equal number are ordered by role
and text (nulls first); repeated rows stay repeated.  Rows with a null
conversation id form one conversation.  A conversation becomes one text and so
one row: its length is the only thing that bounds a group.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
_LINE = "<|im_line|>"  # a line break in a role, which must stay on one line


def escape(text: Column) -> Column:
    """Text in which no control string can stand: ``<|`` gains a bar."""
    return F.regexp_replace(text, r"<(\|+)", r"<$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def _pattern(control: str) -> str:
    return control.replace("|", r"\|")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), one row per conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start (from 1) and
    length, in characters of ``formatted``, of every text of ``loss_role``.
    Time grows with a conversation's length: every turn becomes a piece of text
    that knows its neighbours' roles and how many characters come before it.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(_LINE))
    rows = turns.select("conv_id", "turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    goes_on = F.lag("role").over(in_order).eqNullSafe(F.col("role"))
    speaks_on = F.lead("role").over(in_order).eqNullSafe(F.col("role"))
    pieces = rows.select(
        "conv_id", F.row_number().over(in_order).alias("number"), "text", (F.col("role") == loss_role).alias("loss"),
        F.when(goes_on, F.lit(NEXT)).otherwise(F.concat(F.lit(START), "role", F.lit("\n"))).alias("head"),
        F.when(speaks_on, F.lit("")).otherwise(F.lit(END)).alias("tail"))
    before = Window.partitionBy("conv_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("text") + F.length("tail")
    start = (F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head") + 1).cast("int")
    span = F.struct(start.alias("start"), F.length("text").alias("length"))
    placed = pieces.select("conv_id", F.struct("number", F.concat("head", "text", "tail").alias("piece"),
                                               F.when(F.col("loss"), span).alias("span")).alias("turn"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.piece", "").alias("formatted"),
                        F.array_compact("turns.span").alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``, unescaped."""
    pieces = F.split(formatted, _pattern(START))
    blocks = F.slice(pieces, F.lit(2), F.size(pieces))

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        spoken = unescape(F.replace(role, F.lit(_LINE), F.lit("\n")))
        return F.transform(F.split(body, _pattern(NEXT)), lambda text: F.struct(
            spoken.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


@F.pandas_udf(StringType())
def read_loss_text(formatted: pd.Series, loss_spans: pd.Series) -> pd.Series:
    """All text under the loss mask, unescaped, in order."""
    def read(text: str, spans: list) -> str:
        return "".join(re.sub(r"<\|(\|+)", r"<\1", text[s["start"] - 1:s["start"] - 1 + s["length"]]) for s in spans)

    return pd.Series([read(*row) for row in zip(formatted, loss_spans)], dtype=object)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and check sums of what can be read back from the texts.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text
    and line break of every turn), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.
    """
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text("formatted", "loss_spans").alias("loss_text"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
