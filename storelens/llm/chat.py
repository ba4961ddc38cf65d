"""Formats conversations as training text that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. The
grammar is checked by a round trip: each turn is written as it is and parsed again, and where
the parser finds anything else than that turn, its content is escaped. Escaping puts a
backslash into every ``<|`` and one more into those that already have some; the parser takes
one away. So most texts stay as they are, and control strings in texts can't end a turn.

Nulls: a null role or text counts as empty. Turns are sorted by number, those without a number
first; turns that share a number are sorted by role and text, and repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: A line break inside a role, which ends at the first one.
BREAK = "<|br|>"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def write(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column | str) -> Column:
    """The turns of a formatted text: an array of role and text. What doesn't follow the
    grammar becomes a turn with a null text."""

    def turn(piece: Column) -> Column:
        role, held = F.substring_index(piece, "\n", 1), F.substring_index(piece, END, 1)
        text = F.substr(held, F.char_length(role) + 2)
        whole = piece == F.concat(role, F.lit("\n"), text, F.lit(END + "\n"))
        return F.struct(
            unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), F.when(whole, unescape(text)).alias("text")
        )

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from its turns (conv_id, turn, role, text): conv_id, formatted,
    and mask, the ranges (start from 0, length, in characters) of the assistant's texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = parse(write(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    escaped_role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK))
    safe = source.withColumn("plain", same).select(
        "conv_id",
        "turn",
        (F.col("role") == LEARNED).alias("learned"),
        F.when(F.col("plain"), F.col("role")).otherwise(escaped_role).alias("role"),
        F.when(F.col("plain"), F.col("text")).otherwise(escape(F.col("text"))).alias("text"),
    )
    written = safe.withColumn("written", write(F.col("role"), F.col("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.char_length("written")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    length = F.char_length("text")
    placed = written.select(
        "conv_id",
        F.row_number().over(order).alias("n"),
        "written",
        F.when(F.col("learned"), F.struct((end - len(END) - 1 - length).alias("start"), length.alias("length"))).alias("range"),
    )
    parts = F.array_sort(F.collect_list(F.struct("n", "written", "range")))
    return placed.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: p["written"]), "").alias("formatted"),
        F.filter(F.transform("parts", lambda p: p["range"]), lambda r: r.isNotNull()).alias("mask"),
    )


def turn_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: conv_id, n_turns, a SHA-256 digest of all
    roles and texts, the characters under the loss mask and their digest, and the length of the
    formatted text."""
    done = format_conversations(turns)
    learned = F.transform("mask", lambda r: unescape(F.substr("formatted", (r["start"] + 1).cast("int"), r["length"])))
    read = done.select("conv_id", "formatted", parse("formatted").alias("turns"), F.array_join(learned, "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
