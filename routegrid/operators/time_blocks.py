"""Counts of sliding windows that are added up inside tasks.

Repeating every ride for each window that holds it makes 30 rows of one. Instead time is
cut into blocks of windows, about as many as fit side by side into the length of one. A
block gets the rides that its windows hold, so each ride goes to about two blocks, and
the task that has a block adds up its windows one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from routegrid.config import Windows

MINUTE_US = 60_000_000


def _spans(windows: Windows, single: bool) -> tuple[int, int, int]:
    """Microseconds of a window, of a slide and of a block."""
    size, slide = windows.size_minutes * MINUTE_US, windows.slide_minutes * MINUTE_US
    return size, slide, slide if single else max(size // slide, 1) * slide


def blocks_of(time: Column, windows: Windows, single: bool = False) -> Column:
    """The blocks with windows that hold a time. A block is named by the start of its
    last window, in microseconds. With ``single``, every window is a block of its own."""
    size, slide, span = _spans(windows, single)

    def floor(value: Column, step: int) -> Column:
        return value - F.pmod(value, F.lit(step))

    at = F.unix_micros(time)
    first, last = floor(at - size, slide) + slide, floor(at, slide)
    return F.sequence(floor(first, span) + (span - slide), floor(last, span) + (span - slide), F.lit(span))


def starts_of(block: int, windows: Windows, single: bool = False) -> np.ndarray:
    """The starts of a block's windows."""
    _, slide, span = _spans(windows, single)
    return np.arange(block - span + slide, block + slide, slide)


def numbered_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number among the distinct keys in ascending order, and for every
    distinct key a row that has it."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    numbers = np.empty(len(order), dtype=np.int64)
    numbers[order] = np.cumsum(new) - 1
    return numbers, order[new]


def window_totals(
    starts: np.ndarray, size: int, times: np.ndarray, keys: np.ndarray, counts: list[np.ndarray]
) -> Iterator[tuple[int, np.ndarray, list[np.ndarray], np.ndarray]]:
    """Per window with rides: its start, its keys in ascending order, their sums of each of
    ``counts``, and their latest times. Rows are given in the order of ``times``."""
    number = int(keys.max(initial=-1)) + 1
    latest = np.empty(number, dtype=np.int64)
    for start in starts:
        i, j = np.searchsorted(times, (start, start + size))
        if i == j:
            continue
        held = keys[i:j]
        latest[held] = times[i:j]  # the last of several values stays
        found = np.flatnonzero(np.bincount(held, minlength=number))
        sums = [np.bincount(held, c[i:j], number)[found].astype(np.int64) for c in counts]
        yield int(start), found, sums, latest[found]


def best_first(counts: np.ndarray, latest: np.ndarray, n: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows by count, then latest time, both descending, and their ranks.
    Full ties share a rank and keep their order. With ``n``, only ranks up to it."""
    rows = np.arange(len(counts))
    if n is not None and len(rows) > n:
        rows = np.flatnonzero(counts >= np.partition(counts, -n)[-n])
    rows = rows[np.lexsort((-latest[rows], -counts[rows]))]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (np.diff(counts[rows]) != 0) | (np.diff(latest[rows]) != 0)
    ranks = np.maximum.accumulate(np.where(new, np.arange(1, len(rows) + 1), 0))
    return (rows, ranks) if n is None else (rows[ranks <= n], ranks[ranks <= n])
