"""The live job's lateness rule, evaluated as a batch job over delivered files.

Read as a stream, each delivery file (in name order) is one micro-batch. The
watermark a batch meets is the latest in-grid drop-off of all earlier
batches minus the delay, and epoch 0 for the first; an in-grid ride counts
only if its drop-off is after that watermark, and a late ride is dropped from
every window, open or not.

Watermarks depend only on per-file maxima, so they are computed on a table
with one row per delivered file, written once to the shared work folder and
joined back to the rides. That table grows with the number of deliveries, not
with the rides in them; one task orders it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routegrid.config import DEFAULT_GRID, DEFAULT_WINDOWS, LATE_DELAY_MINUTES, TOP_N, Grid, Windows
from routegrid.operators.cells import assign_cells, in_grid_rides, usable
from routegrid.operators.ranking import leaderboards, padding_slot
from routegrid.operators.windows import route_window_counts, slide_unit, window_end
from routegrid.schema import ROUTE_COLUMNS
from routegrid.session import stored

EPOCH = _dt.datetime(1970, 1, 1)
_COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def _delay(minutes: int):
    return F.expr(f"INTERVAL {minutes} MINUTES")


def batch_watermarks(trips: DataFrame, grid: Grid = DEFAULT_GRID, delay_minutes: int = LATE_DELAY_MINUTES) -> DataFrame:
    """Per delivered file: batch id, rows, in-grid rides, and the watermarks
    before (``watermark``) and after (``next_watermark``) the batch.

    One scan and one aggregation per file give all three counts; one ordering
    of the per-file rows gives both the batch number and the running maximum.
    """
    celled = assign_cells(trips.select("source_file", "dropoff_datetime", *_COORDS), grid)
    ok = usable(grid)
    per_file = celled.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(ok, True)).alias("in_grid"),
        F.max(F.when(ok, F.col("dropoff_datetime"))).alias("max_dropoff"),
    )
    order = Window.orderBy("source_file")
    before = F.max("max_dropoff").over(order.rowsBetween(Window.unboundedPreceding, -1))
    through = F.max("max_dropoff").over(order.rowsBetween(Window.unboundedPreceding, 0))
    epoch = F.lit(EPOCH).cast("timestamp")
    wm = F.coalesce(before - _delay(delay_minutes), epoch)
    marks = per_file.select(
        (F.row_number().over(order) - 1).cast("bigint").alias("batch_id"),
        "source_file",
        "rows_read",
        "in_grid",
        wm.alias("watermark"),
        F.coalesce(through - _delay(delay_minutes), wm).alias("next_watermark"),
    )
    return stored(marks, "watermarks")


def late_rides(trips: DataFrame, grid: Grid = DEFAULT_GRID, delay_minutes: int = LATE_DELAY_MINUTES) -> DataFrame:
    """Every in-grid ride with its batch, the watermark it met and whether it counted."""
    return judged_rides(trips, batch_watermarks(trips, grid, delay_minutes), grid)


def judged_rides(trips: DataFrame, marks: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """:func:`late_rides` by the watermarks of :func:`batch_watermarks`."""
    joined = in_grid_rides(trips, grid).join(marks.select("source_file", "batch_id", "watermark"), "source_file")
    return joined.select(
        "batch_id",
        "source_file",
        "medallion",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
        "watermark",
        (F.col("dropoff_datetime") > F.col("watermark")).alias("accepted"),
    )


def accepted_rides(trips: DataFrame, grid: Grid = DEFAULT_GRID, delay_minutes: int = LATE_DELAY_MINUTES) -> DataFrame:
    return late_rides(trips, grid, delay_minutes).where("accepted")


def watermark_progress(trips: DataFrame, grid: Grid = DEFAULT_GRID, delay_minutes: int = LATE_DELAY_MINUTES) -> DataFrame:
    """Per delivered file: rows read, in-grid, accepted and late, and the watermarks."""
    marks = batch_watermarks(trips, grid, delay_minutes)
    split = (
        judged_rides(trips, marks, grid)
        .groupBy("batch_id")
        .agg(
            F.count(F.when(F.col("accepted"), True)).alias("accepted"),
            F.count(F.when(~F.col("accepted"), True)).alias("late"),
        )
    )
    return marks.join(split, "batch_id", "left").select(
        "batch_id",
        "source_file",
        "rows_read",
        "in_grid",
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        "watermark",
        "next_watermark",
    )


def accepted_route_counts(
    trips: DataFrame, grid: Grid = DEFAULT_GRID, windows: Windows = DEFAULT_WINDOWS, delay_minutes: int = LATE_DELAY_MINUTES
) -> DataFrame:
    """Per window and route, counts over accepted rides only."""
    return route_window_counts(accepted_rides(trips, grid, delay_minutes), windows)


def _window_totals(rides: DataFrame, aggs: dict, windows: Windows) -> DataFrame:
    """Per sliding window: sums or maxima of per-unit values, via the slide units."""
    unit = slide_unit(F.col("dropoff_datetime"), windows).alias("unit")
    units = rides.groupBy(unit).agg(*[agg(F.col(c)).alias(name) for name, (agg, c) in aggs.items()])
    expanded = units.select(F.window("unit", windows.size, windows.slide).alias("w"), *aggs.keys())
    rollup = {"sum": F.sum, "max": F.max, "count": F.sum}
    return expanded.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
        *[rollup[agg.__name__](F.col(name)).alias(name) for name, (agg, _) in aggs.items()]
    )


def late_loss_by_window(
    trips: DataFrame, grid: Grid = DEFAULT_GRID, windows: Windows = DEFAULT_WINDOWS, delay_minutes: int = LATE_DELAY_MINUTES
) -> DataFrame:
    """Per window: in-grid rides, those the live job counted, and those it dropped."""
    rides = late_rides(trips, grid, delay_minutes).withColumn("ok", F.col("accepted").cast("bigint"))
    totals = _window_totals(rides, {"rides": (F.count, "dropoff_datetime"), "accepted": (F.sum, "ok")}, windows)
    return totals.select(
        "window_start",
        "window_end",
        F.col("rides").cast("bigint").alias("rides"),
        F.col("accepted").cast("bigint").alias("accepted"),
        (F.col("rides") - F.col("accepted")).cast("bigint").alias("dropped"),
    )


def route_delay_profile(
    trips: DataFrame, grid: Grid = DEFAULT_GRID, windows: Windows = DEFAULT_WINDOWS, delay_minutes: int = LATE_DELAY_MINUTES
) -> DataFrame:
    """Per window with dropped rides: their number, and how many minutes they were behind
    the watermark they met (the 50th, 90th and 99th percentile, never interpolated, and the
    most). A ride counts under any delay that is longer by more than that.

    Equal delays of a slide unit are counted once, and only these counts are repeated for
    all windows and summed up in order.
    """
    late = late_rides(trips, grid, delay_minutes).where(~F.col("accepted"))
    behind = (F.unix_micros("watermark") - F.unix_micros("dropoff_datetime")).alias("behind")
    units = late.groupBy(slide_unit(F.col("dropoff_datetime"), windows).alias("unit"), behind).agg(F.count(F.lit(1)).alias("n"))
    values = (
        units.select(F.window("unit", windows.size, windows.slide).start.alias("window_start"), "behind", "n")
        .groupBy("window_start", "behind")
        .agg(F.sum("n").alias("n"))
    )
    window = Window.partitionBy("window_start")
    ordered = values.withColumns(
        {"through": F.sum("n").over(window.orderBy("behind")), "dropped": F.sum("n").over(window)}
    )

    def percentile(p: int):
        reached = F.col("through") * 100 >= F.col("dropped") * p
        return (F.min(F.when(reached, F.col("behind"))) / 60e6).alias(f"p{p}")

    return ordered.groupBy("window_start", "dropped").agg(
        percentile(50), percentile(90), percentile(99), (F.max("behind") / 60e6).alias("max_late")
    ).select("window_start", window_end(F.col("window_start"), windows).alias("window_end"), "dropped", "p50", "p90", "p99", "max_late")


def live_updates_per_batch(
    trips: DataFrame, grid: Grid = DEFAULT_GRID, windows: Windows = DEFAULT_WINDOWS, delay_minutes: int = LATE_DELAY_MINUTES
) -> DataFrame:
    """Per micro-batch: accepted rides and the number of windows they update."""
    marks = batch_watermarks(trips, grid, delay_minutes)
    accepted = judged_rides(trips, marks, grid).where("accepted")
    units = accepted.groupBy("batch_id", slide_unit(F.col("dropoff_datetime"), windows).alias("unit")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # Of the windows that hold a unit, the one that starts with it counts its rides.
    start = F.window("unit", windows.size, windows.slide).start
    updated = (
        units.select("batch_id", "unit", "n", start.alias("window_start"))
        .groupBy("batch_id", "window_start")
        .agg(F.sum(F.when(F.col("window_start") == F.col("unit"), F.col("n"))).alias("n"))
        .groupBy("batch_id")
        .agg(F.sum("n").alias("accepted"), F.count(F.lit(1)).alias("windows_updated"))
    )
    return marks.join(updated, "batch_id", "left").select(
        "batch_id",
        "source_file",
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("windows_updated", F.lit(0)).cast("bigint").alias("windows_updated"),
    )


def live_leaderboards(
    trips: DataFrame,
    n: int = TOP_N,
    grid: Grid = DEFAULT_GRID,
    windows: Windows = DEFAULT_WINDOWS,
    delay_minutes: int = LATE_DELAY_MINUTES,
) -> DataFrame:
    """The live job's final leaderboard per window, computed in one batch pass.

    ``batch_id`` is the last batch that added an accepted ride to the window.
    """
    accepted = accepted_rides(trips, grid, delay_minutes)
    boards = leaderboards(route_window_counts(accepted, windows, best=n), n)
    last = _window_totals(accepted, {"batch_id": (F.max, "batch_id")}, windows).select("window_start", "batch_id")
    return boards.join(last, "window_start").select("batch_id", "window_start", "window_end", "top")


def live_static_differences(
    static_boards: DataFrame, live_boards: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Windows whose live leaderboard differs from the static one, slot by slot."""
    joined = static_boards.join(
        live_boards.select("window_start", F.col("top").alias("live_top")), "window_start", "left"
    )
    return _differences(joined, n)


def static_vs_live(
    trips: DataFrame,
    n: int = TOP_N,
    grid: Grid = DEFAULT_GRID,
    windows: Windows = DEFAULT_WINDOWS,
    delay_minutes: int = LATE_DELAY_MINUTES,
) -> DataFrame:
    """Windows whose live leaderboard (accepted rides) differs from the static
    one (all in-grid rides)."""
    judged = late_rides(trips, grid, delay_minutes)
    boards = [leaderboards(route_window_counts(rides, windows, best=n), n) for rides in (judged, judged.where("accepted"))]
    return live_static_differences(*boards, n)


def _differences(joined: DataFrame, n: int) -> DataFrame:
    """From ``top`` (static) and ``live_top`` (null when nothing was accepted)."""
    padding = F.array_repeat(padding_slot(), n)
    live_top = F.coalesce(F.col("live_top"), padding)
    static_top = F.col("top")
    changed = F.aggregate(
        F.sequence(F.lit(0), F.lit(n - 1)),
        F.lit(0),
        lambda acc, i: acc + F.when(F.get(static_top, i) == F.get(live_top, i), 0).otherwise(1),
    )
    out = joined.select(
        "window_start",
        "window_end",
        static_top.alias("static_top"),
        live_top.alias("live_top"),
        changed.cast("int").alias("changed_slots"),
    )
    return out.where(F.col("changed_slots") > 0)
