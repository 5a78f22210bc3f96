"""Per-window ranking, top-N cuts and fixed-length leaderboards.

Ranks are window functions partitioned by window start. A filter on the rank
directly above the window function lets Spark insert a per-group limit on
both sides of the shuffle, so each map task forwards at most the top N (plus
ties) of every window instead of all its routes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routegrid.config import DEFAULT_WINDOWS, TOP_N, Windows
from routegrid.operators.global_rank import global_rank
from routegrid.operators.windows import window_counts
from routegrid.schema import ROUTE_COLUMNS



def score_order():
    """Ride count, then latest drop-off, both descending."""
    return [F.desc("ride_count"), F.desc("latest_dropoff")]

EPOCH = _dt.datetime(1970, 1, 1)


def _score_window(partition: list[str], keys: list[str] | None = None, total: bool = False):
    order = score_order()
    if total:
        order += [F.asc(k) for k in (keys or ROUTE_COLUMNS)]
    spec = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return spec


def rank_routes(counts: DataFrame, partition: list[str] | None = None, name: str = "route_rank") -> DataFrame:
    """Rank by ride count, then latest drop-off, both descending; full ties share a rank."""
    partition = ["window_start"] if partition is None else partition
    return counts.withColumn(name, F.rank().over(_score_window(partition)))


def rank_all_routes(rides: DataFrame, windows: Windows = DEFAULT_WINDOWS, name: str = "route_rank") -> DataFrame:
    """The counts of all routes in every window over ``rides``, ranked as by
    :func:`rank_routes` without a cut. Windows are ranked where they are counted, so
    their routes are neither moved nor sorted again."""
    return window_counts(rides, ROUTE_COLUMNS, windows, rank=name)


def top_routes(counts: DataFrame, n: int = TOP_N, partition: list[str] | None = None, name: str = "route_rank") -> DataFrame:
    """Top ``n`` per window with ties kept: may give more than ``n`` rows."""
    return rank_routes(counts, partition, name).where(F.col(name) <= F.lit(n))


def top_routes_exact(
    counts: DataFrame, n: int = TOP_N, keys: list[str] | None = None, partition: list[str] | None = None
) -> DataFrame:
    """At most ``n`` routes per window; full ties broken by the smaller route."""
    keys = ROUTE_COLUMNS if keys is None else keys
    partition = ["window_start"] if partition is None else partition
    spec = Window.partitionBy(*partition).orderBy(*score_order(), *[F.asc(k) for k in keys])
    return counts.withColumn("position", F.row_number().over(spec)).where(F.col("position") <= F.lit(n))


def padding_slot():
    """The slot that fills a leaderboard with fewer routes than slots."""
    return F.struct(
        F.lit(-1).alias("pickup_row"),
        F.lit(-1).alias("pickup_col"),
        F.lit(-1).alias("dropoff_row"),
        F.lit(-1).alias("dropoff_col"),
        F.lit(-1).cast("bigint").alias("ride_count"),
        F.lit(EPOCH).cast("timestamp").alias("latest_dropoff"),
    )


def slot_struct():
    return F.struct(
        *[F.col(c) for c in ROUTE_COLUMNS],
        F.col("ride_count").cast("bigint").alias("ride_count"),
        F.col("latest_dropoff"),
    )


def pad_slots(slots, n: int = TOP_N):
    """Exactly ``n`` slots: the given ones in order, then padding."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.coalesce(F.get(slots, i), padding_slot()),
    )


def leaderboards(counts: DataFrame, n: int = TOP_N, group: list[str] | None = None) -> DataFrame:
    """One row per window: ``top`` holds exactly ``n`` slots, best first.

    Built on :func:`top_routes_exact`, so each window collects at most ``n``
    rows before the array is formed.
    """
    group = ["window_start", "window_end"] if group is None else group
    ranked = top_routes_exact(counts, n, partition=[c for c in group if c != "window_end"])
    boards = ranked.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col("position"), slot_struct().alias("slot")))).alias("ranked")
    )
    return boards.select(*group, pad_slots(F.col("ranked.slot"), n).alias("top"))


def order_results(ranked: DataFrame, rank_col: str = "route_rank") -> DataFrame:
    """Global order by window, then rank, then route."""
    return ranked.orderBy("window_start", rank_col, *ROUTE_COLUMNS)


def route_totals(rides: DataFrame) -> DataFrame:
    """Per route over the whole input: rides, first and latest drop-off, and rank."""
    totals = rides.groupBy(*ROUTE_COLUMNS).agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.min("dropoff_datetime").alias("first_dropoff"),
        F.max("dropoff_datetime").alias("latest_dropoff"),
    )
    return global_rank(totals, score_order(), "route_rank").select(
        *ROUTE_COLUMNS, "ride_count", "first_dropoff", "latest_dropoff", "route_rank"
    )


def window_summary(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per window: rides, distinct routes, top count, ties across the cut, padding.

    Routes of a window are first grouped by score. More than ``n`` of them rank
    within the top ``n`` exactly when one group of equal scores begins before the
    cut and ends after it.
    """
    scores = counts.groupBy("window_start", "window_end", "ride_count", "latest_dropoff").agg(F.count(F.lit(1)).alias("tied"))
    through = F.sum("tied").over(Window.partitionBy("window_start").orderBy(*score_order()))
    totals = scores.withColumn("through", through).groupBy("window_start", "window_end").agg(
        F.sum(F.col("ride_count") * F.col("tied")).cast("bigint").alias("rides"),
        F.sum("tied").alias("routes"),
        F.max("ride_count").alias("top_count"),
        F.bool_or((F.col("through") > n) & (F.col("through") - F.col("tied") < n)).alias("tie_at_cut"),
    )
    return totals.withColumn("padded", F.col("routes") < F.lit(n))
