"""Formatting conversations for training from their event logs.

A log holds events of conversations, in order of ``seq`` within a turn: ``message`` opens a
message, ``delta`` adds streamed text to it, ``edit`` replaces its text, and ``regenerate``
starts its text anew, with deltas to follow. Events belong to the latest message of their turn.
The final text of a message is the text since its last message, edit or regenerate event.

The template writes a turn as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break. A text that holds such control strings is escaped: every ``<``, any number of
backslashes, ``|`` gets one backslash more, so no ``<|`` is left in it, and reading takes that
backslash away again. The loss mask lists the assistant's texts as places in the output.

Everything is DataFrame operations. The log is folded by (conversation, turn), so a long
conversation is spread until its finished messages are put together into one row.

Defined results: null text and null roles are empty; rows that repeat a turn are messages of
their own, in order of role and text; a null turn comes first; a null conversation id is a
conversation of its own; events before any message of their turn open one; other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, ROLE_BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without ``<|``, from which ``unescaped`` gets it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, part, role, text) of a log (conv_id, turn, seq, event,
    role, text); ``part`` counts the messages of a turn from 1."""
    ordered = Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text", "event").rowsBetween(Window.unboundedPreceding, 0)
    opens, restarts = F.col("event") == "message", F.col("event").isin("message", "edit", "regenerate")
    staged = events.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.greatest(F.count(F.when(opens, 1)).over(ordered), F.lit(1)).alias("part"),
        F.count(F.when(restarts, 1)).over(ordered).alias("version"),
        F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text", "event")).alias("at"),
    )
    in_order = F.array_sort(F.collect_list(F.struct("at", "text")))
    versions = staged.groupBy("conv_id", "turn", "part", "version").agg(F.min_by("role", "at").alias("role"), in_order.alias("texts"))
    return (
        versions.groupBy("conv_id", "turn", "part")
        .agg(F.min_by("role", "version").alias("role"), F.max_by("texts", "version").alias("texts"))
        .select("conv_id", "turn", "part", "role", F.array_join("texts.text", "").alias("text"))
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, and ``loss``, the places (start, length, in code
    points from 0) of the texts to train on."""
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK))
    turns = messages.select(
        "conv_id", "turn", "part", "role", F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body")
    ).withColumn("turn_text", F.concat("head", "body", F.lit(END + "\n")))
    earlier = Window.partitionBy("conv_id").orderBy("turn", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.select(
        "conv_id",
        "turn_text",
        (F.coalesce(F.sum(F.length("turn_text")).over(earlier), F.lit(0)) + F.length("head")).alias("start"),
        F.when(F.col("role") == TRAINED_ROLE, F.length("body")).cast("bigint").alias("length"),
    )
    return (
        placed.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "length", "turn_text"))).alias("turns"))
        .select(
            "conv_id",
            F.array_join("turns.turn_text", "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t["length"].isNotNull()), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 2147483646)

    def turn(piece: Column) -> Column:
        break_at = F.locate("\n", piece)
        role = F.replace(F.substring(piece, F.lit(1), break_at - 1), F.lit(ROLE_BREAK), F.lit("\n"))
        text = F.substring(piece, break_at + 1, F.length(piece) - break_at - len(END) - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and describe what the output holds: turns and
    text under the loss mask are read back from it."""
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("event"), "role", "text")
    output = format_conversations(fold_events(events))
    masked = F.array_join(F.transform("loss", lambda span: unescaped(F.substring(F.col("formatted"), (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
    read = output.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), masked.alias("masked"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("masked").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
