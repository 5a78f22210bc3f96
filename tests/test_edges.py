"""Edge cases of binning, filtering, ranking and the update log, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from helpers import ROUTE_A, at, ride, rides_df
from routegrid.config import Grid
from routegrid.functions.grid import cell_index
from routegrid.operators import boards, cells
from routegrid.operators.global_rank import global_rank
from routegrid.operators.ranking import rank_routes, top_routes, top_routes_exact
from routegrid.schema import UPDATE_LOG_SCHEMA


def test_half_steps_go_to_the_higher_cell(spark):
    df = spark.createDataFrame([(-0.5,), (0.5,), (299.5,), (1.49,), (None,), (float("nan"),), (float("inf"),), (1e12,), (-1e300,)], "x double")
    got = [r.i for r in df.select(cell_index(F.col("x"), 0.0, 1.0).alias("i")).collect()]
    assert got == [1, 2, 301, 2, None, None, None, None, None]


def test_dirty_rides_are_rejected_without_error(spark):
    good = ride(at("00:10"), ROUTE_A)
    rows = [
        good,
        ride(None, ROUTE_A),
        ride(at("00:10"), (float("nan"), -74.0, 41.0, -74.0)),
        ride(at("00:10"), (None, -74.0, 41.0, -74.0)),
        ride(at("00:10"), (float("inf"), -74.0, 41.0, -74.0)),
        ride(at("00:10"), (1e12, -74.0, 41.0, -74.0)),
        ride(at("00:10"), (0.0, 0.0, 41.0, -74.0)),
        ride(at("00:10"), (40.132 - 0.004491556, -74.913585, 41.474937, -74.913585)),
    ]
    df = rides_df(spark, rows)
    kept = cells.in_grid_trips(df).count()
    reasons = [r.reason for r in cells.rejected_trips(df).collect()]
    assert kept == 1
    assert sorted(reasons) == sorted(["no_time", "bad_point", "bad_point", "bad_point", "off_grid", "off_grid", "off_grid"])


def test_route_and_its_reverse_are_two_routes(spark):
    from helpers import LAT_ROW1, LAT_ROW300, LON_COL1
    there = (LAT_ROW1, LON_COL1, LAT_ROW300, LON_COL1)
    back = (LAT_ROW300, LON_COL1, LAT_ROW1, LON_COL1)
    from routegrid.plans.pipelines import window_route_counts
    counts = window_route_counts(rides_df(spark, [ride(at("00:10"), there), ride(at("00:10"), back)]))
    assert counts.select("pickup_row", "dropoff_row").distinct().count() == 2


def _twelve_routes(spark):
    t = dt.datetime(2013, 1, 1, 0, 10)
    rows = []
    for i in range(12):
        count = 20 - i if i < 9 else 5  # places 10 and 11 tie fully with place 12 lower
        if i == 11:
            count = 4
        rows.append(Row(window_start=t, pickup_row=1, pickup_col=12 - i, dropoff_row=1, dropoff_col=1, ride_count=count, latest_dropoff=t))
    return spark.createDataFrame(rows)


def test_ties_at_the_cut(spark):
    counts = _twelve_routes(spark)
    assert top_routes(counts, 10).count() == 11
    exact = top_routes_exact(counts, 10).orderBy("position").collect()
    assert len(exact) == 10
    # Of the two tied routes at places 10 and 11, the smaller one is kept.
    assert exact[-1].pickup_col == 2


def test_global_rank_equals_a_single_window_rank(spark):
    rows = [(i % 7, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int")
    order = [F.desc("a"), F.desc("b")]
    ranked = global_rank(df, order, "r", partitions=5)
    brute = df.withColumn("r", F.rank().over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    assert sorted(ranked.collect()) == sorted(brute.collect())


def _log_rows(spark):
    # Made-up update log: batch 2 retried twice, batch 3's clock ran backwards.
    w0 = dt.datetime(2025, 6, 2, 0, 0)
    w1 = w0 + dt.timedelta(minutes=30)

    def slot(r, c):
        return Row(pickup_row=r, pickup_col=1, dropoff_row=1, dropoff_col=1, ride_count=c, latest_dropoff=w0)

    pad = Row(pickup_row=-1, pickup_col=-1, dropoff_row=-1, dropoff_col=-1, ride_count=-1, latest_dropoff=dt.datetime(1970, 1, 1))
    rows = [
        (1, w0, w1, dt.datetime(2025, 6, 2, 1, 0), [slot(5, 1), pad]),
        (2, w0, w1, dt.datetime(2025, 6, 2, 2, 0), [slot(5, 2), pad]),
        (2, w0, w1, dt.datetime(2025, 6, 2, 2, 0), [slot(5, 2), pad]),
        (2, w0, w1, dt.datetime(2025, 6, 2, 2, 5), [slot(6, 3), slot(5, 2)]),
        (3, w0, w1, dt.datetime(2025, 6, 2, 1, 30), [slot(6, 4), slot(5, 2)]),
    ]
    return spark.createDataFrame(rows, UPDATE_LOG_SCHEMA)


def test_update_log_reductions(spark):
    log = _log_rows(spark)
    latest = boards.latest_leaderboards(log).collect()
    assert len(latest) == 1 and latest[0].batch_id == 3
    distinct = boards.distinct_board_updates(log).orderBy("batch_id").collect()
    assert [r.batch_id for r in distinct] == [1, 2, 3]
    assert distinct[1].top[0].pickup_row == 6
    changes = boards.leader_changes(log).orderBy("batch_id").collect()
    assert [(r.batch_id, r.pickup_row) for r in changes] == [(1, 5), (2, 6)]
    entries = boards.board_entries(log).orderBy("slot").collect()
    assert [(e.slot, e.pickup_row, e.ride_count) for e in entries] == [(1, 6, 4), (2, 5, 2)]
    merged = boards.merge_update_log(log).collect()
    assert [r.batch_id for r in merged] == [1, 2, 2, 2, 3]


def test_update_line_format(spark):
    log = _log_rows(spark).where("batch_id = 1")
    line = boards.format_update_log(log).first().line
    assert line == (
        "(2025-06-02 00:00:00.0,2025-06-02 00:30:00.0)-2025-06-02 01:00:00.0 : \t"
        "[((5,1),(1,1)) : 1,2025-06-02 00:00:00.0]\t"
        "[((-1,-1),(-1,-1)) : -1,1970-01-01 00:00:00.0]\t"
    )


def test_rank_shares_and_skips(spark):
    t = dt.datetime(2013, 1, 1)
    df = spark.createDataFrame(
        [(t, 1, 3, t), (t, 2, 3, t), (t, 3, 1, t)], "window_start timestamp, pickup_row int, ride_count long, latest_dropoff timestamp"
    )
    assert sorted(r.route_rank for r in rank_routes(df).collect()) == [1, 1, 3]


@pytest.mark.parametrize("value", [float("nan"), None])
def test_empty_input_keeps_the_schema(spark, value):
    from routegrid.plans.pipelines import frequent_routes
    empty = rides_df(spark, [ride(at("00:10"), (value, value, value, value))])
    out = frequent_routes(empty)
    assert out.count() == 0
    assert out.columns == ["window_start", "window_end", "pickup_row", "pickup_col", "dropoff_row", "dropoff_col", "latest_dropoff", "ride_count", "route_rank"]


def test_rank_within_groups_spread_over_ranges(spark):
    from pyspark.sql import Window

    # One large group and several small ones, ranked with many more ranges than groups.
    rows = [(0 if i % 3 else i % 5, i % 13, (i * 7) % 17) for i in range(900)]
    df = spark.createDataFrame(rows, "g int, a int, b int")
    order = [F.desc("a"), F.desc("b")]
    ranked = global_rank(df, order, "r", partitions=16, within=["g"])
    brute = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(ranked.collect()) == sorted(brute.collect())
