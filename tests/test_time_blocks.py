"""Sliding windows are added up from blocks of time. All rides are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import ROUTE_A, at, canonical_rows, ride, rides_df
from routegrid.config import DEFAULT_WINDOWS, Windows
from routegrid.operators import lateness, ranking, windows
from routegrid.operators.time_blocks import blocks_of
from routegrid.schema import ROUTE_COLUMNS
from routegrid.streaming.counts import merged_units


@pytest.fixture(scope="module")
def rides(spark):
    random.seed(3)
    start = dt.datetime(1969, 12, 31, 22, 50)
    rows = [(start + dt.timedelta(seconds=random.randrange(9000)), random.randrange(-1, 3), 1, 2, random.randrange(3)) for _ in range(300)]
    return spark.createDataFrame(rows, f"dropoff_datetime timestamp, {', '.join(f'{c} int' for c in ROUTE_COLUMNS)}")


@pytest.mark.parametrize("size, slide", [(30, 1), (30, 5), (30, 20), (7, 3), (10, 10)])
def test_windows_of_any_slide_hold_their_rides(rides, size, slide):
    each = windows.sliding_windows(rides, Windows(size, slide)).groupBy("window_start", "window_end", *ROUTE_COLUMNS)
    want = each.agg(F.max("dropoff_datetime"), F.count("*"))
    assert canonical_rows(windows.route_window_counts(rides, Windows(size, slide)).collect()) == canonical_rows(want.collect())


def test_a_ride_goes_to_two_blocks_instead_of_thirty_windows(rides):
    blocks = rides.select(F.size(blocks_of(F.col("dropoff_datetime"), DEFAULT_WINDOWS)).alias("n"))
    assert blocks.agg(F.max("n")).first()[0] == 2


def test_all_routes_are_ranked_where_they_are_counted(rides):
    want = ranking.rank_routes(windows.route_window_counts(rides))
    got = ranking.rank_all_routes(rides)
    assert canonical_rows(got.collect()) == canonical_rows(want.collect())
    assert "Window [" not in got._jdf.queryExecution().executedPlan().toString()


def test_only_the_best_routes_of_a_window_leave_its_task(rides):
    counts = windows.route_window_counts(rides)
    best = windows.route_window_counts(rides, best=2)
    assert 0 < best.count() < counts.count()
    assert canonical_rows(best.collect()) == canonical_rows(ranking.top_routes(counts, 2).drop("route_rank").collect())


def test_stream_state_has_one_count_for_each_minute_and_route():
    times, routes = np.array([59, 10, 61, 20, 30]), np.array([7, 7, 7, 8, 7])
    assert merged_units(times, routes, np.array([1, 2, 1, 1, 1]), 60).tolist() == [[20, 59, 61], [8, 7, 7], [1, 4, 1]]
    assert merged_units(times, routes, np.array([1, 2, 1, 1, 1]), None).tolist() == [[20, 61], [8, 7], [1, 5]]


def test_comparing_live_and_static_boards_repeats_no_ride_for_every_window(spark):
    plan = lateness.static_vs_live(rides_df(spark, [ride(at("00:10"), ROUTE_A)]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Expand" not in plan
