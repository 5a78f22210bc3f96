"""Reductions of a leaderboard update log.

A log row is one leaderboard of one window written by one micro-batch.
Retried batches leave copies (exact, or with a later ``updated_at``), and
wall-clock times may run backwards against batch ids, so newness is decided
by ``batch_id`` first. The reductions are ``max_by`` aggregates, which combine
map-side: a window updated by very many batches never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routegrid.functions.text import update_line
from routegrid.schema import ROUTE_COLUMNS

LOG_COLUMNS = ["batch_id", "window_start", "window_end", "updated_at", "top"]


def _newest(log: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    row = F.struct(*[F.col(c) for c in LOG_COLUMNS])
    rank = F.struct(*[F.col(c) for c in order])
    return log.groupBy(*keys).agg(F.max_by(row, rank).alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in LOG_COLUMNS])


def merge_update_log(log: DataFrame) -> DataFrame:
    """Every row, ordered by window, then batch, then write time."""
    return log.select(*LOG_COLUMNS).orderBy("window_start", "batch_id", "updated_at")


def distinct_board_updates(log: DataFrame) -> DataFrame:
    """One row per window and batch: the latest write."""
    return _newest(log, ["batch_id", "window_start"], ["updated_at"])


def latest_leaderboards(log: DataFrame) -> DataFrame:
    """The newest leaderboard of each window: greatest batch, then latest write."""
    return _newest(log, ["window_start"], ["batch_id", "updated_at"])


def _filled_slots(log: DataFrame, *more: str) -> DataFrame:
    """One row per slot ``s`` at place ``pos`` that holds a route."""
    slots = log.select("window_start", "batch_id", *more, F.posexplode("top").alias("pos", "s"))
    padding = F.col("s.ride_count") == -1
    for c in ROUTE_COLUMNS:
        padding &= F.col(f"s.{c}") == -1
    return slots.where(~padding)


def board_entries(log: DataFrame) -> DataFrame:
    """One row per filled slot of each window's newest leaderboard."""
    filled = _filled_slots(latest_leaderboards(log), "window_end")
    return filled.select(
        "window_start",
        "window_end",
        "batch_id",
        (F.col("pos") + 1).cast("int").alias("slot"),
        *[F.col(f"s.{c}").alias(c) for c in ROUTE_COLUMNS],
        F.col("s.ride_count").alias("ride_count"),
        F.col("s.latest_dropoff").alias("latest_dropoff"),
    )


def leader_changes(log: DataFrame) -> DataFrame:
    """Updates whose leading route differs from the window's previous update.

    Ordering is per window over its distinct updates, a group bounded by the
    number of micro-batches that touched the window.
    """
    updates = distinct_board_updates(log).select(
        "window_start", "batch_id", F.col("top")[0].alias("lead")
    )
    leader = F.struct(*[F.col(f"lead.{c}") for c in ROUTE_COLUMNS])
    prev = F.lag(leader).over(Window.partitionBy("window_start").orderBy("batch_id"))
    changed = updates.withColumn("leader", leader).withColumn("prev", prev).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("leader"))
    )
    return changed.select(
        "window_start",
        "batch_id",
        *[F.col(f"lead.{c}").alias(c) for c in ROUTE_COLUMNS],
        F.col("lead.ride_count").alias("ride_count"),
    )


def board_setbacks(log: DataFrame) -> DataFrame:
    """Routes whose count in a window fell below that of an earlier batch.

    The live job only adds rides to a window, so every row is a sign of lost state.
    A route that was missing from some boards is compared with its last ones before.
    """
    slots = _filled_slots(distinct_board_updates(log)).select("window_start", "batch_id", "s.*")
    counts = slots.groupBy("window_start", "batch_id", *ROUTE_COLUMNS).agg(F.max("ride_count").alias("ride_count"))
    earlier = Window.partitionBy("window_start", *ROUTE_COLUMNS).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("highest_before", F.max("ride_count").over(earlier)).where("ride_count < highest_before")


def format_update_log(log: DataFrame) -> DataFrame:
    """Each update rendered as the text line of the log format."""
    return log.select("batch_id", "window_start", update_line().alias("line"))
