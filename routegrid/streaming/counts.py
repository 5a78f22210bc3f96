"""The keyed state of the stream jobs: route counts of windows.

Where nothing expires, each ride goes to the one or two blocks of neighbouring windows that
hold it, so neither the way to the state nor the state repeats it for every window. A
block keeps its rides counted per slide unit (a minute by default) and route, and adds up
only those windows that a batch's rides fall in. Where windows expire, each has a state of
its own, which is freed with it and holds one count for each route.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from routegrid.config import Grid, Windows
from routegrid.functions.grid import route_key, route_of_key
from routegrid.operators.cells import COORDINATES, in_grid_rides
from routegrid.operators.time_blocks import MINUTE_US, best_first, blocks_of, numbered_keys, starts_of, window_totals
from routegrid.operators.windows import whole_units

#: Of every unit and route: latest drop-off, packed route and rides, as 64-bit numbers.
COUNTS = ["latest", "route", "rides"]
BLOCK_STATE = "counts binary"
BEST_ROUTES = "start long, routes array<long>, counts array<long>, latest array<long>"


def merged_units(times: np.ndarray, routes: np.ndarray, rides: np.ndarray, unit: int | None) -> np.ndarray:
    """One column for each unit and route, in the order of their latest times. Without
    ``unit``, all times are of one."""
    units = times // unit if unit else np.zeros_like(times)
    order = np.lexsort((times, routes, units))
    times, routes, rides, units = times[order], routes[order], rides[order], units[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(units) != 0) | (np.diff(routes) != 0)]))
    last = np.append(first[1:], len(order)) - 1
    merged = np.stack([times[last], routes[last], np.add.reduceat(rides, first)])
    return merged[:, merged[0].argsort(kind="stable")]


def packed(batches: Iterator[pa.RecordBatch], unit: int) -> Iterator[pa.RecordBatch]:
    """One row for each slide unit of a batch: its latest ``time``, and the time and route of
    all its ``rides`` as 64-bit numbers."""
    for batch in batches:
        rides = np.stack([batch[c].to_numpy() for c in ("time", "route")], axis=1)
        rides = rides[rides[:, 0].argsort(kind="stable")]
        ends = np.flatnonzero(np.diff(rides[:, 0] // unit, append=np.iinfo(np.int64).max)) + 1
        together = [r.tobytes() for r in np.split(rides, ends[:-1])] if len(ends) else []
        yield pa.RecordBatch.from_arrays([pa.array(rides[ends - 1, 0]), pa.array(together, pa.binary())], ["time", "rides"])


def unpacked(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every ride of packed rows, as ``time`` and ``route``."""
    for part in parts:
        yield pd.DataFrame(np.frombuffer(b"".join(part["rides"]), dtype=np.int64).reshape(-1, 2), columns=["time", "route"])


def compressed(units: np.ndarray) -> bytes:
    """Counts as a compressed Arrow stream."""
    batch, sink = pa.record_batch(list(units), COUNTS), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompressed(state: bytes) -> np.ndarray:
    """The counts that :func:`compressed` was given."""
    return np.stack([column.to_numpy() for column in pa.ipc.open_stream(state).read_next_batch()])


class BlockCounts:
    """The state function of a block: folds rides in, gives the best routes of their windows.

    With ``expires``, every window is a block of its own, rides at or before the watermark
    are dropped, and the state is freed once the watermark has passed the window's end.
    With ``updates``, the best routes are those among the routes that a batch has rides of,
    with ties; so a few late rides do not add up all others once more.

    One late ride fetches and stores the counts of its whole block, which Spark copies and
    recodes byte by byte on their way. So blocks are stored compressed. Single windows expire
    soon and get few late rides; theirs are stored as they are.
    """

    def __init__(self, n: int, windows: Windows, expires: bool, updates: bool):
        self.n, self.windows, self.expires, self.updates = n, windows, expires, updates
        self.size = windows.size_minutes * MINUTE_US
        self.unit = None if expires else whole_units(windows).slide_minutes * MINUTE_US

    def known(self, state: GroupState) -> np.ndarray:
        """The stored counts."""
        if not state.exists:
            return np.empty((len(COUNTS), 0), dtype=np.int64)
        value = state.get[0]
        return np.frombuffer(value, dtype=np.int64).reshape(len(COUNTS), -1) if self.expires else decompressed(value)

    def keep(self, units: np.ndarray, starts: np.ndarray, state: GroupState) -> None:
        """Stores the counts that windows after the watermark hold, until the next one ends."""
        if self.expires:
            still_open = starts[starts + self.size > state.getCurrentWatermarkMs() * 1000]
            units = units[:, units[0] >= still_open[0]] if len(still_open) else units[:, :0]
            if not units.size:
                state.remove()
                return
        state.update((units.tobytes() if self.expires else compressed(units),))
        if self.expires:
            state.setTimeoutTimestamp(int(still_open[0] + self.size) // 1000)

    def __call__(self, key: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts = starts_of(key[0], self.windows, self.expires)
        known = self.known(state)
        if state.hasTimedOut:
            self.keep(known, starts, state)
            return
        new = pd.concat(parts)
        times, routes = new["time"].to_numpy(), new["route"].to_numpy()
        if self.expires:
            on_time = times > state.getCurrentWatermarkMs() * 1000
            times, routes = times[on_time], routes[on_time]
            if not len(times):
                if state.exists:
                    self.keep(known, starts, state)
                return
        updated = np.isin(known[1], routes) if self.updates else np.ones(known.shape[1], dtype=bool)
        units = merged_units(*np.hstack([known[:, updated], np.stack([times, routes, np.ones_like(times)])]), self.unit)
        every = np.hstack([known[:, ~updated], units])
        every = every[:, every[0].argsort(kind="stable")]
        self.keep(every, starts, state)
        units = units if self.updates else every

        times = np.sort(times)
        touched = starts[np.searchsorted(times, starts) < np.searchsorted(times, starts + self.size)]
        numbers, examples = numbered_keys([units[1]])
        boards = []
        for start, found, (rides,), latest in window_totals(touched, self.size, units[0], numbers, [units[2]]):
            best, _ = best_first(rides, latest, self.n)
            best = best if self.updates else best[: self.n]
            boards.append((start, units[1][examples[found[best]]], rides[best], latest[best]))
        yield pd.DataFrame(boards, columns=["start", "routes", "counts", "latest"])


def best_routes(rides: DataFrame, n: int, grid: Grid, windows: Windows, delay_minutes: int | None = None, updates: bool = False) -> DataFrame:
    """A stream of every window that a batch's rides fall in: ``start``, ``end`` and
    ``routes``, its ``n`` best over all rides so far as structs, best first.

    With ``delay_minutes``, rides so far behind the latest one of earlier batches are dropped.
    With ``updates``, only routes that the batch has rides of are given, ties kept.
    """
    expires = delay_minutes is not None
    located = in_grid_rides(rides.select("dropoff_datetime", *COORDINATES), grid)
    unit = whole_units(windows).slide_minutes * MINUTE_US
    units = located.select(F.unix_micros("dropoff_datetime").alias("time"), route_key(grid).alias("route")).mapInArrow(
        lambda batches: packed(batches, unit), "time long, rides binary"
    )
    units = units.select(F.timestamp_micros("time").alias("latest"), "rides")
    if expires:
        units = units.withWatermark("latest", f"{delay_minutes} minutes")
    # The watermark needs the column of times itself.
    held = units.select(F.explode(blocks_of(F.col("latest"), windows, single=expires)).alias("start"), "rides", *(["latest"] if expires else []))
    timeout = GroupStateTimeout.EventTimeTimeout if expires else GroupStateTimeout.NoTimeout
    counts = BlockCounts(n, windows, expires, updates)

    def count(key: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return counts(key, unpacked(parts), state)

    best = held.groupBy("start").applyInPandasWithState(count, BEST_ROUTES, BLOCK_STATE, "update", timeout)

    def slot(s: Column) -> Column:
        return F.struct(*route_of_key(s["routes"], grid), s["counts"].alias("ride_count"), F.timestamp_micros(s["latest"]).alias("latest_dropoff"))

    return best.select(
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + windows.size_minutes * MINUTE_US).alias("window_end"),
        F.transform(F.arrays_zip("routes", "counts", "latest"), slot).alias("routes"),
    )
