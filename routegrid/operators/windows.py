"""Event-time windows and per-window route counts.

Sliding windows multiply every ride by size/slide (30 by default). Counting
is therefore done in two steps: rides are first reduced to one row per slide
unit (a minute by default) and route, with map-side partial aggregation, and
only those rows are added up, one window after the other, by tasks that each have
a stretch of time (see :mod:`routegrid.operators.time_blocks`). The result is
identical because windows start and end on whole slide units.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routegrid.config import DEFAULT_WINDOWS, Windows
from routegrid.operators.time_blocks import MINUTE_US, best_first, blocks_of, numbered_keys, starts_of, window_totals
from routegrid.schema import ROUTE_COLUMNS

EVENT_TIME = "dropoff_datetime"


def sliding_windows(df: DataFrame, windows: Windows = DEFAULT_WINDOWS, time_col: str = EVENT_TIME) -> DataFrame:
    """One row per ride and window [start, start + size) that holds its time."""
    w = F.window(time_col, windows.size, windows.slide)
    return df.withColumn("window", w).withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    ).drop("window")


def window_end(start: Column, windows: Windows = DEFAULT_WINDOWS) -> Column:
    return start + F.expr(f"INTERVAL {windows.size_minutes} MINUTES")


def slide_unit(time_col: Column, windows: Windows = DEFAULT_WINDOWS) -> Column:
    """Start of the slide unit holding a time (the whole minute by default)."""
    if windows.slide_minutes == 1:
        return F.date_trunc("minute", time_col)
    return F.window(time_col, windows.slide).start


def unit_route_counts(rides: DataFrame, windows: Windows = DEFAULT_WINDOWS, keys: list[str] | None = None) -> DataFrame:
    """Per slide unit and route: ride count and latest drop-off."""
    keys = ROUTE_COLUMNS if keys is None else keys
    return (
        rides.select(slide_unit(F.col(EVENT_TIME), windows).alias("unit"), *keys, EVENT_TIME)
        .groupBy("unit", *keys)
        .agg(F.count(F.lit(1)).alias("ride_count"), F.max(EVENT_TIME).alias("latest_dropoff"))
    )


def minute_route_counts(rides: DataFrame) -> DataFrame:
    """Per whole minute of drop-off and route: ride count and latest drop-off."""
    return unit_route_counts(rides, Windows(size_minutes=1, slide_minutes=1)).withColumnRenamed(
        "unit", "minute"
    ).select("minute", *ROUTE_COLUMNS, "latest_dropoff", "ride_count")


def counts_to_merge(rides: DataFrame, keys: list[str], windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Rows of window_start, ``keys``, ride_count and latest_dropoff that add up to
    the counts per sliding window: one for each window and slide unit with rides."""
    if windows.size_minutes % windows.slide_minutes == 0:
        return unit_route_counts(rides, windows, keys).select(
            F.window("unit", windows.size, windows.slide).start.alias("window_start"), *keys, "ride_count", "latest_dropoff"
        )
    return sliding_windows(rides.select(*keys, EVENT_TIME), windows).select(
        "window_start", *keys, F.lit(1).cast("bigint").alias("ride_count"), F.col(EVENT_TIME).alias("latest_dropoff")
    )


def add_up_units(
    units: DataFrame, keys: list[str], counts: list[str], windows: Windows = DEFAULT_WINDOWS, best: int | None = None, rank: str | None = None
) -> DataFrame:
    """Per sliding window and key: the sums of ``counts`` and the latest drop-off.

    ``units`` has ``keys`` (whole numbers), ``latest_dropoff`` and ``counts``; all rides
    of a row belong to the same windows. With ``best``, only the keys among the best so
    many of each window by the first count, then latest drop-off, ties kept. ``rank``
    names a column for a key's place in that order; full ties share one.
    """

    def add_up(block: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        times = rows["latest"].to_numpy()
        order = times.argsort(kind="stable")
        key_values = [rows[k].to_numpy()[order] for k in keys]
        numbers, examples = numbered_keys(key_values)
        starts, size = starts_of(block[0].as_py(), windows), windows.size_minutes * MINUTE_US
        for start, found, sums, latest in window_totals(starts, size, times[order], numbers, [rows[c].to_numpy()[order] for c in counts]):
            ranks = []
            if rank or best:
                at, places = best_first(sums[0], latest, best)
                found, sums, latest, ranks = found[at], [s[at] for s in sums], latest[at], [places.astype("int32")] if rank else []
            values = [pa.repeat(pa.scalar(start, pa.int64()), len(found)), *[k[examples[found]] for k in key_values], latest, *sums, *ranks]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names)

    fields = [T.StructField("start", T.LongType()), *[units.schema[k] for k in keys], T.StructField("latest", T.LongType())]
    fields += [T.StructField(c, T.LongType()) for c in counts] + ([T.StructField(rank, T.IntegerType())] if rank else [])
    names = [f.name for f in fields]
    block = F.explode(blocks_of(F.col("latest_dropoff"), windows)).alias("block")
    held = units.select(block, *keys, F.unix_micros("latest_dropoff").alias("latest"), *counts)
    return held.groupBy("block").applyInArrow(add_up, T.StructType(fields)).select(
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + windows.size_minutes * MINUTE_US).alias("window_end"),
        *keys,
        F.timestamp_micros("latest").alias("latest_dropoff"),
        *names[len(keys) + 2 :],
    )


def whole_units(windows: Windows) -> Windows:
    """``windows`` with the longest slide of which every window holds whole ones only."""
    return Windows(windows.size_minutes, math.gcd(windows.size_minutes, windows.slide_minutes))


def window_counts(
    rides: DataFrame, keys: list[str], windows: Windows = DEFAULT_WINDOWS, best: int | None = None, rank: str | None = None
) -> DataFrame:
    """Per sliding window and key: ride count and latest drop-off.

    ``keys`` are the grouping columns besides the window (the four route
    indexes, or one cell). Rides must already be filtered to usable ones.
    ``best`` and ``rank`` are those of :func:`add_up_units`.
    """
    return add_up_units(unit_route_counts(rides, whole_units(windows), keys), keys, ["ride_count"], windows, best, rank)


def route_window_counts(rides: DataFrame, windows: Windows = DEFAULT_WINDOWS, best: int | None = None) -> DataFrame:
    """Per sliding window and route: number of rides and latest drop-off. With ``best``,
    only the routes among the best so many of their window, ties kept."""
    return window_counts(rides, ROUTE_COLUMNS, windows, best)


def tumbling_route_counts(rides: DataFrame, minutes: int = 60) -> DataFrame:
    """Per tumbling window (clock hour by default) and route; each ride counts once."""
    w = F.window(EVENT_TIME, f"{minutes} minutes")
    return (
        rides.select(w.alias("w"), *ROUTE_COLUMNS, EVENT_TIME)
        .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *ROUTE_COLUMNS)
        .agg(F.max(EVENT_TIME).alias("latest_dropoff"), F.count(F.lit(1)).alias("ride_count"))
    )


def cell_flow_balance(rides: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Per sliding window and cell: rides leaving, rides arriving and their difference.

    Both ends of a ride count in the windows of its drop-off. A positive balance means
    that taxis drain away."""
    cell = ["cell_row", "cell_col"]
    sides = [F.struct(F.lit(end == "pickup").alias("leaves"), *[F.col(c.replace("cell", end)).alias(c) for c in cell]) for end in ("pickup", "dropoff")]
    ends = rides.select(EVENT_TIME, F.inline(F.array(*sides)))
    flows = [F.sum(F.when(side, F.col("ride_count")).otherwise(0)) for side in (F.col("leaves"), ~F.col("leaves"))]
    counts = counts_to_merge(ends, ["leaves", *cell], windows).groupBy("window_start", *cell)
    return counts.agg(flows[0].alias("leaving"), flows[1].alias("arriving")).select(
        "window_start",
        window_end(F.col("window_start"), windows).alias("window_end"),
        *cell,
        "leaving",
        "arriving",
        (F.col("leaving") - F.col("arriving")).alias("balance"),
    )
