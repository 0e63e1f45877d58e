"""Chat conversations as training examples, one for each assistant turn.

An example holds all turns up to one assistant turn, and only that reply is
trainable. If a conversation goes on after its last reply, a further example holds
all of it and trains nothing, so the examples always hold every turn.

Turns look like ``<|role|>``, a line break, the text, ``</s>`` and a line break. A text or
role that contains such a control string gets a backslash inside it, which reading back
removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>\n"
#: What follows the first character of a control string.
CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings; where backslashes stand at that place already, there is one more."""
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL, "$1")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples ``(conv_id, n_turns, text, loss_start, loss_length)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    loss falls on ``loss_length`` characters from ``loss_start`` on, counted from 0. Turns are
    ordered by ``turn``, then role and text, and repeated rows are turns of their own. Null
    roles and texts are empty; rows with a null ``conv_id`` are one conversation.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    role = lambda turn: F.concat(F.lit("<|"), F.regexp_replace(escape(turn["role"]), r"(\|\\*)(?=>)", r"$1\\"), F.lit("|>\n"))
    marked = grouped.select(
        "conv_id",
        F.transform("turns", lambda turn: F.struct(
            (turn["role"] == "assistant").alias("reply"), role(turn).alias("head"), escape(turn["text"]).alias("body"),
        )).alias("turns"),
    )
    each = marked.select("conv_id", "turns", F.posexplode("turns").alias("place", "last"))
    each = each.where((F.col("last.reply")) | (F.col("place") == F.size("turns") - 1))
    before = F.transform(F.slice("turns", F.lit(1), F.col("place")), lambda turn: F.concat(turn["head"], turn["body"], F.lit(END)))
    each = each.select("conv_id", "place", "last", F.concat(F.array_join(before, ""), F.col("last.head")).alias("context"))
    return each.select(
        "conv_id",
        (F.col("place") + 1).cast("long").alias("n_turns"),
        F.concat("context", "last.body", F.lit(END)).alias("text"),
        F.char_length("context").alias("loss_start"),
        F.when(F.col("last.reply"), F.char_length("last.body")).otherwise(0).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns of one example, as an array of ``(role, text)``."""
    parts = F.split(text, END)
    head = lambda part: F.substring_index(part, "|>\n", 1).substr(F.lit(3), F.length(part))
    role = lambda part: unescape(F.regexp_replace(head(part), r"(\|\\*)\\(?=>)", "$1"))
    body = lambda part: unescape(part.substr(F.instr(part, "|>\n") + 3, F.length(part)))
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(role(part).alias("role"), body(part).alias("text"))
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back, one row per conversation: its turns, and the text under the loss, as digests and lengths."""
    loss = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_length")))
    grouped = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("whole"),
        F.sort_array(F.collect_list(F.struct("n_turns", loss.alias("text")))).alias("losses"),
        F.sum(F.char_length("text")).cast("long").alias("formatted_chars"),
    )
    read = grouped.select(
        "conv_id", read_turns(F.col("whole")).alias("turns"), F.array_join("losses.text", "").alias("loss"), "formatted_chars"
    )
    spelt = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spelt, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
