"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots. Slot ``i`` falls on the golden-ratio point
``frac(i * phi)``; the sources divide [0, 1) among them by the slots they need,
and the source whose interval holds the point fills the slot. Any stretch of
the schedule therefore follows the target shares closely.

Each source's documents stand in a shuffled line, which is read up to three
times over. The source's slots share the words it gives evenly, so that together
they take its target to the word. Slots of all sources hold about the same number
of words, except that a source has ``LEAST_SLOTS`` at least: a small one gives
fewer words at a time and is spread over the whole mix as well.

The number of slots is a parameter, so for any corpus the schedule grows only
with the number of sources. No window holds a whole source: word offsets are
summed within hash buckets, then over the buckets.

Null texts and texts without words have size 0: they stay in the totals and
are never taken. A null source is a source of its own. Rows may share a doc_id
or have none. An empty table gives an empty mix. Columns other than doc_id, text
and source are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routegrid.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1 << 18
#: An interval this many times the mean distance of the points holds some of them.
LEAST_SLOTS = 32
MAX_REPEATS = 3
_GOLDEN = (math.sqrt(5) - 1) / 2
_CELLS = 1024
_BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source its size in words and the words the mix should take of it.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share
    the size of the whole corpus. No target exceeds ``max_repeats`` times its
    source's size; what is above goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one small row per source
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order))
        .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
        .checkpoint()
    )
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    total, level, full = total or 0, (total or 0) / (weights or 1), 0
    while True:
        above = cap <= F.col("weight") * F.lit(level)
        n, taken, rest = sources.agg(
            F.count_if(above), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if n == full or not rest:
            break
        full, level = n, (total - (taken or 0.0)) / rest
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(float(level))))


def slot_needs(targets: DataFrame, slots: int) -> DataFrame:
    """Per source with a target: source_no, source_size, wanted (words), needs (slots)
    and width, the words that such a slot holds."""
    wanted = targets.withColumn("wanted", F.round("target").cast("long")).where("wanted > 0")
    block = max(1.0, (wanted.agg(F.sum("wanted")).first()[0] or 0) / slots)
    needs = F.greatest(F.lit(LEAST_SLOTS), F.ceil(F.col("wanted") / F.lit(block)))
    return wanted.select(
        "source_no", "source_size", "wanted", needs.alias("needs"), F.ceil(F.col("wanted") / needs).alias("width")
    )


def slot_schedule(needs: DataFrame) -> DataFrame:
    """Adds to the sources their slots: slot, and from and to, the words it takes,
    counted along the source's line as it is read again and again."""
    slots, sources = needs.agg(F.coalesce(F.sum("needs"), F.lit(0)), F.count("*")).first()
    cells = _CELLS + sources
    line = Window.orderBy("source_no")  # one small row per source
    upto = F.sum("needs").over(line)
    intervals = needs.withColumn("low", (upto - F.col("needs")) / F.lit(slots)).withColumn("high", upto / F.lit(slots))
    # Points meet their interval by grid cell, so this is an equality join.
    placed = intervals.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    point = (F.col("id") * F.lit(_GOLDEN)) % 1.0
    points = needs.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"), F.floor(point * cells).alias("cell"))
    own = Window.partitionBy("source_no")
    taken = (
        points.join(placed, "cell")
        .where("point >= low and point < high")
        .withColumn("turn", F.row_number().over(own.orderBy("slot")).cast("long") - 1)
        .withColumn("turns", F.count("*").over(own))
    )
    # The first turns take one word more where the words do not divide evenly.
    each, more = F.expr("wanted div turns"), F.expr("wanted % turns")
    start = F.col("turn") * each + F.least("turn", more)
    return taken.select(
        "slot", "source_no", "source_size", "width", start.alias("from"), (start + each + (F.col("turn") < more).cast("long")).alias("to")
    ).where("`from` < `to`")


def shuffled_offsets(sized: DataFrame) -> DataFrame:
    """Adds ``start``: the words before each document in its source's shuffled line."""
    # Documents without an id are shuffled by row, or they would all share a bucket.
    key = F.xxhash64(F.lit("mix"), "doc_id", F.when(F.col("doc_id").isNull(), F.col("row")))
    keyed = sized.withColumn("key", key).withColumn("bucket", F.pmod("key", F.lit(_BUCKETS)))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        keyed.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    )
    inside = Window.partitionBy("source_no", "bucket").orderBy("key", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(buckets, ["source_no", "bucket"])
        .withColumn("start", F.col("base") + F.col("inside"))
        .drop("key", "bucket", "base", "inside")
    )


def mix_sources(docs: DataFrame, slots: int = SLOTS, max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Returns the mix and the documents it draws on.

    The mix has a row for each piece of a document in a slot: slot, row, doc_id,
    first_word (from 0) and words; in slot order it is the training sequence.
    The documents have row (a number of its own for each), doc_id, source, size,
    source_size and target.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = word_count(F.col("text")).alias("size")
    sized = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size).checkpoint()
    targets = source_targets(sized, max_repeats).checkpoint()
    named = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "row", "doc_id", sized["source"], "size", "source_no", "source_size", "target"
    )
    needs = slot_needs(targets, slots).checkpoint()
    # A slot may run over the end of the line and go on at its start.
    passes = F.explode(F.expr("sequence(`from` div source_size, (`to` - 1) div source_size)"))
    turns = (
        slot_schedule(needs)
        .withColumn("pass", passes)
        .withColumn("skipped", F.col("pass") * F.col("source_size"))
        .withColumn("from", F.greatest(F.col("from") - F.col("skipped"), F.lit(0)))
        .withColumn("to", F.least(F.col("to") - F.col("skipped"), F.col("source_size")))
        .select("slot", "source_no", "width", "from", "to", F.explode(F.expr("sequence(`from` div width, (`to` - 1) div width)")).alias("block"))
    )
    # Slots and documents meet by blocks of the line, each pair in the first block they share.
    pieces = (
        shuffled_offsets(named.where("size > 0"))
        .join(needs.select("source_no", "width"), "source_no")
        .select("source_no", "row", "doc_id", "start", "size", F.explode(F.expr("sequence(start div width, (start + size - 1) div width)")).alias("block"))
    )
    begin, end = F.greatest("start", "from"), F.least(F.col("start") + F.col("size"), F.col("to"))
    mix = (
        turns.join(pieces, ["source_no", "block"])
        .withColumn("begin", begin)
        .withColumn("words", end - F.col("begin"))
        .where("words > 0 and begin div width = block")
        .select("slot", "row", "doc_id", (F.col("begin") - F.col("start")).alias("first_word"), "words")
    )
    return mix, named.drop("source_no")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, the words the
    mix takes of it with repeats counted, and its source."""
    mix, sized = mix_sources(docs)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        F.col("target").cast("double").alias("target"),
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        "source",
    )
