"""Text renderings of windows, ranked rows and leaderboards (all built-in expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f``: the fraction of a second without trailing
    zeros but with at least one digit, as in ``00:10:30.0`` or ``22:51:41.737``."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))


def window_label(start: Column, end: Column) -> Column:
    """The window as ``[start,end]`` so that one CSV field can hold it.

    The window is half-open, [start, end), despite the brackets.
    """
    return F.concat(F.lit("["), start.cast("string"), F.lit(","), end.cast("string"), F.lit("]"))


def parse_window_label(label: Column) -> tuple[Column, Column]:
    """Inverse of :func:`window_label`: the typed start and end."""
    body = F.regexp_extract(label, r"^\[([^,]*),([^\]]*)\]$", 1), F.regexp_extract(label, r"^\[([^,]*),([^\]]*)\]$", 2)
    return body[0].cast("timestamp"), body[1].cast("timestamp")


def ranked_row_line() -> Column:
    """A ranked row as ``[[S,E],pr,pc,dr,dc,L,C,K]`` with no spaces."""
    return F.concat(
        F.lit("[["),
        stamp_text(F.col("window_start")),
        F.lit(","),
        stamp_text(F.col("window_end")),
        F.lit("],"),
        F.concat_ws(
            ",",
            F.col("pickup_row").cast("string"),
            F.col("pickup_col").cast("string"),
            F.col("dropoff_row").cast("string"),
            F.col("dropoff_col").cast("string"),
            stamp_text(F.col("latest_dropoff")),
            F.col("ride_count").cast("string"),
            F.col("route_rank").cast("string"),
        ),
        F.lit("]"),
    )


def slot_text(slot: Column) -> Column:
    """One leaderboard slot as ``[((pr,pc),(dr,dc)) : C,L]``."""
    return F.concat(
        F.lit("[(("),
        slot["pickup_row"].cast("string"),
        F.lit(","),
        slot["pickup_col"].cast("string"),
        F.lit("),("),
        slot["dropoff_row"].cast("string"),
        F.lit(","),
        slot["dropoff_col"].cast("string"),
        F.lit(")) : "),
        slot["ride_count"].cast("string"),
        F.lit(","),
        stamp_text(slot["latest_dropoff"]),
        F.lit("]"),
    )


def update_line() -> Column:
    """A leaderboard update as ``(S,E)-U : <tab>`` then every slot followed by a tab."""
    head = F.concat(
        F.lit("("),
        stamp_text(F.col("window_start")),
        F.lit(","),
        stamp_text(F.col("window_end")),
        F.lit(")-"),
        stamp_text(F.col("updated_at")),
        F.lit(" : \t"),
    )
    slots = F.array_join(F.transform(F.col("top"), lambda s: F.concat(slot_text(s), F.lit("\t"))), "")
    return F.concat(head, slots)
