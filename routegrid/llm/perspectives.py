"""Chat formatting by perspective rotation.

A dialogue is rendered once for every participant: that speaker becomes the
assistant, the others become named users, and the loss mask covers what the
assistant says. System turns stay system turns and have no perspective.

A turn reads ``<|im_start|>role`` or ``<|im_start|>user name=NAME``, a line
feed, the text, ``<|im_end|>`` and a line feed. Markers inside texts lose their
first bar, so that no text can end its own turn, and line breaks in names are
written as ``\\n`` and ``\\r``.

A row holds the turns of one stretch of ``PART_TURNS`` turn numbers, so a
dialogue of any length is spread over bounded rows, numbered by ``part``.
Repeated rows count once; different texts with the same turn number stay, in the
order of speaker and text. A null or blank role is the speaker "unknown", a
null text is empty, and a null turn number comes first. Rows without conv_id
belong to no dialogue and are left out. A dialogue of system turns alone gives
no rows. Columns other than conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def _name(role: Column) -> Column:
    """A speaker's name on one line, since a line feed ends the header."""
    return F.replace(F.replace(role, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _harmless(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(START), F.lit("<im_start|>")), F.lit(END), F.lit("<im_end|>"))


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """conv_id, perspective, part, n_turns, text and mask: the (from, to) ranges of
    characters, from 0, on which a model should be trained: what the assistant says
    and the marker that ends it."""
    role = F.trim(F.col("role"))
    turns = (
        conversations.where(F.col("conv_id").isNotNull())
        .select(
            "conv_id",
            F.coalesce(F.col("turn"), F.lit(-1)).alias("turn"),
            _harmless(_name(F.when(role != "", role).otherwise("unknown"))).alias("speaker"),
            _harmless(F.coalesce("text", F.lit(""))).alias("text"),
        )
        .distinct()
    )
    speakers = turns.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    part = F.floor(F.col("turn") / part_turns)
    parts = turns.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")
    )

    def rendered(turn: Column) -> Column:
        own = turn["speaker"] == F.col("perspective")
        name = F.when(own, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM)
        head = F.concat(F.lit(START), F.coalesce(name, F.concat(F.lit("user name="), turn["speaker"])), F.lit("\n"))
        return F.struct(head.alias("head"), F.concat(turn["text"], F.lit(END)).alias("body"), own.alias("own"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<from:int,to:int>>)").alias("mask"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("from"), end.alias("to")))
        return F.struct((end + 1).alias("at"), F.when(turn["own"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return (
        parts.join(speakers, "conv_id")
        .withColumn("turns", F.transform("turns", rendered))
        .select(
            "conv_id",
            "perspective",
            "part",
            F.size("turns").alias("n_turns"),
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
            F.aggregate("turns", nothing, step)["mask"].alias("mask"),
        )
    )
