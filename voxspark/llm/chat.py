"""Chat formatting: the turns of a conversation as one training text with a loss mask.

A block of turns is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Turns in a row by
the same role share a block, with ``<|im_next|>`` between their texts. Inside texts and roles
``<|`` is written ``<\\|`` and every ``<\\..\\|`` gets one more backslash, so no text can forge a
control string and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _pattern(control: str) -> str:
    return control.replace("|", r"\|")


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, segments.

    turns has conv_id, turn, role and text; other columns are ignored. Turns are ordered by turn,
    then role and text, with a null turn first; repeated rows are turns of their own. A null text
    or role is empty, and rows without conv_id form one conversation. segments are the parts of
    `formatted` in order, each with the flag `loss`: true for the texts of the learned role. A
    conversation becomes a single text, so its turns have to fit one row.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("text")))).alias("t"))

    def parts(turn: Column, i: Column) -> Column:
        before = F.try_element_at(F.col("t"), F.when(i > 0, i).otherwise(F.size("t") + 1).cast("int"))["role"]
        opening = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), escape(turn["role"]), F.lit(BODY))
        mark = F.when(before.eqNullSafe(turn["role"]), F.lit(NEXT)).otherwise(opening)
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learned_role).alias("loss")))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("t", parts)), last)
    return (chats.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text) in their original form."""
    blocks = F.split(formatted, _pattern(END))

    def turns(block: Column) -> Column:
        sides = F.split(F.substring(block, F.lit(len(START) + 1), F.length(block)), _pattern(BODY))
        return F.transform(F.split(sides[1], _pattern(NEXT)),
                           lambda t: F.struct(unescape(sides[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def read_learned(segments: Column) -> Column:
    """All text under the loss mask in its original form, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what reading the result back gives."""
    back = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                      read_learned(F.col("segments")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
