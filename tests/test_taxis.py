"""Empty moves, the forecast and the backfill over small rides made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import LAT_ROW1, LAT_ROW300, LON_COL1, LON_COL300, at, canonical_rows, ride, rides_df
from routegrid.operators import forecast
from routegrid.operators.backfill import COLUMNS, backfill_ranking
from routegrid.plans import jobs
from routegrid.plans.pipelines import frequent_routes, routed_rides
from routegrid.schema import DELIVERED_RIDE_SCHEMA, TRIP_LINES_SCHEMA
from routegrid.sources.rides import read_trips

NW, NE, SW, OFF = (LAT_ROW1, LON_COL1), (LAT_ROW1, LON_COL300), (LAT_ROW300, LON_COL1), (0.0, 0.0)


def _trip(taxi, begin, end, start, stop):
    row = dict(zip(DELIVERED_RIDE_SCHEMA.fieldNames(), ride(end, (*start, *stop), medallion=taxi), strict=True))
    return tuple((row | {"pickup_datetime": begin}).values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_day_before(spark, data_root, folder):
    trips = read_trips(spark, str(data_root / folder))
    got = forecast.pickup_forecast(trips).cache()
    day = got.agg(F.min("hour")).first()[0].date()
    before = forecast.hourly_pickups(trips).where(F.col("day") == day - dt.timedelta(days=1)).drop("day")
    both = got.withColumn("hour_of_day", F.hour("hour")).join(before, ["pickup_row", "pickup_col", "hour_of_day"], "left")
    error = [F.sum(F.pow(F.col("actual") - v, 2)) for v in (F.col("predicted"), F.coalesce("rides", F.lit(0)))]
    model, repeated, worst = both.agg(*error, F.min("predicted")).first()
    assert model <= 0.65 * repeated and worst >= 0
    cells = forecast.hourly_pickups(trips).where(F.col("day") < day).select("pickup_row", "pickup_col").distinct()
    assert got.count() == 24 * cells.count()
    assert got.agg(F.sum("actual")).first()[0] <= forecast.hourly_pickups(trips).where(F.col("day") == day).agg(F.sum("rides")).first()[0]


def test_forecast_uses_earlier_days_only(spark):
    def trips(on_the_day):
        first = dt.datetime(2025, 5, 1, 9)
        days = [first] * 3 + [first + dt.timedelta(days=1)] * 5 + [first + dt.timedelta(days=2)] * on_the_day
        return rides_df(spark, [ride(t, (*NW, *NE)) for t in days])

    few, many = ({r.hour.hour: r for r in forecast.pickup_forecast(trips(n)).collect()} for n in (1, 9))
    assert {h: r.predicted for h, r in few.items()} == {h: r.predicted for h, r in many.items()}
    assert (few[9].actual, many[9].actual, many[10].actual) == (1, 9, 0)
    assert 3 < few[9].predicted < 5 and few[10].predicted == 0
    alone = rides_df(spark, [ride(dt.datetime(2025, 5, 1), (*NW, *NE)), ride(dt.datetime(2025, 5, 3), (*NW, *NE))])
    assert forecast.pickup_forecast(alone).count() == 0


def _rides_at(spark, *routes_and_times):
    return routed_rides(rides_df(spark, [ride(at(t), (*start, *stop)) for start, stop, t in routes_and_times]))


def test_backfill_restates_touched_windows(spark):
    random.seed(3)
    rides, backlog = (
        [(random.choice([NW, NE, SW]), random.choice([NW, NE]), f"{hour:02d}:{random.randrange(60):02d}") for _ in range(60) for hour in hours]
        for hours in ((5, 6, 7), (7, 9))
    )
    trips, late = _rides_at(spark, *rides), _rides_at(spark, *backlog)

    def ranked(df, n):
        from routegrid.operators.ranking import top_routes
        from routegrid.operators.windows import route_window_counts

        return top_routes(route_window_counts(df), n)

    got = backfill_ranking(trips, late, ranked(trips, 2), 2)
    plain = [c for c in COLUMNS if c not in ("backlog_rides", "previous_rank")]
    assert canonical_rows(got.select(*plain).collect()) == canonical_rows(ranked(trips.unionByName(late), 2).select(*plain).collect())
    keys = ["window_start", "pickup_row", "pickup_col", "dropoff_row", "dropoff_col"]
    for other, there, here in ((ranked(trips, 2), "route_rank", "previous_rank"), (ranked(late, 99), "ride_count", "backlog_rides")):
        joined = got.select(*keys, F.col(here).alias("got")).join(other.select(*keys, F.col(there).alias("want")), keys, "left")
        missing = F.lit(0) if here == "backlog_rides" else F.lit(None)
        assert joined.where(~F.col("got").eqNullSafe(F.coalesce("want", missing))).count() == 0


def test_backfill_without_good_lines_changes_nothing(spark, tmp_path):
    trips = rides_df(spark, [ride(at(t), (*NW, *stop)) for t, stop in [("08:00", NE), ("08:05", SW), ("08:40", NE)]])
    trips.write.parquet(f"{tmp_path}/trips.parquet")
    spark.createDataFrame([("f", 1, "not a ride"), ("f", 2, "")], TRIP_LINES_SCHEMA).write.parquet(f"{tmp_path}/trip_lines.parquet")
    got = jobs.backfill_frequent_routes(spark, str(tmp_path))
    want = frequent_routes(trips).withColumns({"backlog_rides": F.lit(0), "previous_rank": F.col("route_rank")}).select(*COLUMNS)
    assert got.columns == want.columns and got.count() > 0
    assert canonical_rows(got.collect()) == canonical_rows(want.collect())
