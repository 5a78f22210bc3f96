"""The three small ride scenarios every implementation of the route job must reproduce.

Route A is cell (1,1) to (1,300) and B is (1,1) to (300,1); times are on
2013-01-01, with 23:xx on the day before.
"""

from __future__ import annotations

import datetime as dt

from helpers import ROUTE_A, ROUTE_B, at, rides_df, ride
from routegrid.config import DEFAULT_GRID, TOP_N
from routegrid.operators.ranking import leaderboards
from routegrid.plans.pipelines import frequent_routes, window_route_counts
from routegrid.streaming.live import read_live_log, start_live_leaderboards

A = (1, 1, 1, 300)
B = (1, 1, 300, 1)
PAD = (-1, -1, -1, -1)


def minutes(first: str, last: str) -> list[dt.datetime]:
    start, end = at(first), at(last)
    out = []
    while start <= end:
        out.append(start)
        start += dt.timedelta(minutes=1)
    return out


def boards_by_window(df, n):
    """{window_start: [(route, count, latest), ...]} with padding slots removed."""
    out = {}
    for row in df.collect():
        slots = []
        for s in row["top"][:n]:
            route = (s["pickup_row"], s["pickup_col"], s["dropoff_row"], s["dropoff_col"])
            if route != PAD:
                slots.append((route, s["ride_count"], s["latest_dropoff"]))
        out[row["window_start"]] = slots
    return out


def expect(table):
    """Expands [(first, last, [(route, count, latest), ...]), ...] per window start."""
    out = {}
    for first, last, slots in table:
        for w in minutes(first, last):
            out[w] = [(r, c, at(t)) for r, c, t in slots]
    return out


def test_windows_and_ranking(spark):
    times_a = ["00:10", "00:15", "00:20", "00:25"]
    times_b = ["00:15", "00:16", "00:17", "00:25"]
    rows = [ride(at(t), ROUTE_A) for t in times_a] + [ride(at(t), ROUTE_B) for t in times_b]
    counts = window_route_counts(rides_df(spark, rows))
    got = boards_by_window(leaderboards(counts, 3), 3)
    want = expect(
        [
            ("23:41", "23:45", [(A, 1, "00:10")]),
            ("23:46", "23:46", [(A, 2, "00:15"), (B, 1, "00:15")]),
            ("23:47", "23:47", [(B, 2, "00:16"), (A, 2, "00:15")]),
            ("23:48", "23:50", [(B, 3, "00:17"), (A, 2, "00:15")]),
            ("23:51", "23:55", [(A, 3, "00:20"), (B, 3, "00:17")]),
            ("23:56", "00:10", [(A, 4, "00:25"), (B, 4, "00:25")]),
            ("00:11", "00:15", [(B, 4, "00:25"), (A, 3, "00:25")]),
            ("00:16", "00:16", [(B, 3, "00:25"), (A, 2, "00:25")]),
            ("00:17", "00:17", [(A, 2, "00:25"), (B, 2, "00:25")]),
            ("00:18", "00:20", [(A, 2, "00:25"), (B, 1, "00:25")]),
            ("00:21", "00:25", [(A, 1, "00:25"), (B, 1, "00:25")]),
        ]
    )
    assert len(got) == 45
    assert got == want


def test_grid_bounds(spark):
    first = (DEFAULT_GRID.origin_lat, DEFAULT_GRID.origin_lon)
    inside = (*first, *first)
    off = []
    for index in (0, 301):  # just outside the valid 1 to 300, at each end and on each axis
        north = (first[0] + (index - 1) * DEFAULT_GRID.lat_step, first[1])
        east = (first[0], first[1] + (index - 1) * DEFAULT_GRID.lon_step)
        off += [(*north, *first), (*first, *north), (*east, *first), (*first, *east)]
    rows = [ride(at("00:10"), r) for r in off] + [ride(at("00:10"), inside)]
    ranked = frequent_routes(rides_df(spark, rows), 3).collect()
    assert len(ranked) == 30
    assert {(r.pickup_row, r.pickup_col, r.dropoff_row, r.dropoff_col) for r in ranked} == {(1, 1, 1, 1)}
    assert {r.window_start for r in ranked} == set(minutes("23:41", "00:10"))
    assert all(r.ride_count == 1 and r.route_rank == 1 for r in ranked)


def test_default_leaderboard_length(spark):
    rows = [ride(at("00:10"), ROUTE_A)]
    boards = leaderboards(window_route_counts(rides_df(spark, rows)))
    top = boards.first()["top"]
    assert len(top) == TOP_N
    assert top[1]["ride_count"] == -1 and top[1]["latest_dropoff"].year == 1970
