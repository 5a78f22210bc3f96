"""Shifts, overlaps, shared rides, fares and stands over rides made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import LAT_ROW1, LAT_ROW300, LON_COL1, LON_COL300, ROUTE_A, at, ride, rides_df
from routegrid.operators import fares, stands, timelines
from routegrid.schema import DELIVERED_RIDE_SCHEMA
from routegrid.session import temporary_settings
from routegrid.sources.rides import read_trips

NW, NE, SW = (LAT_ROW1, LON_COL1), (LAT_ROW1, LON_COL300), (LAT_ROW300, LON_COL1)


def _trip(begin, end, route=(*NW, *NE), **more):
    row = dict(zip(DELIVERED_RIDE_SCHEMA.fieldNames(), ride(end, route), strict=True))
    return tuple((row | {"pickup_datetime": begin} | more).values())


def test_conflicts_by_hand(spark):
    trips = [
        _trip(at("08:50"), at("10:10")),
        _trip(at("09:30"), at("10:05")),
        _trip(at("09:30"), at("10:05"), source_file="f1"),  # sent again
        _trip(at("10:05"), at("10:20")),  # begins when another ends
        _trip(at("10:20"), at("10:20")),  # no length
        _trip(at("08:00"), at("08:30"), medallion="N"),
        _trip(at("08:30"), at("08:40"), medallion="N"),
    ]
    (row,) = timelines.medallion_conflicts(rides_df(spark, trips)).collect()
    assert tuple(row) == ("M", 3, 2, at("09:30"), 40.0)


def test_shifts_by_hand(spark):
    trips = [
        _trip(at("01:00"), at("01:30"), fare_amount=10.0, tip_amount=float("nan")),
        _trip(at("01:20"), at("01:50"), fare_amount=-2.0),
        _trip(at("07:49:59"), at("08:00"), fare_amount=5.0),  # a second less than six hours later
        _trip(at("14:00"), at("14:00"), fare_amount=1.0),  # exactly six hours later, without length
        _trip(at("14:00"), at("13:00")),  # ends before it begins
        _trip(at("14:00"), at("14:30"), hack_license=None),
    ]
    got = sorted(map(tuple, timelines.driver_shifts(rides_df(spark, trips)).collect()))
    assert got == [("H", at("01:00"), at("08:00"), 3, 50 + 601 / 60, 13.0), ("H", at("14:00"), at("14:00"), 1, 0.0, 1.0)]


def _most_pairs(minutes):
    """The most pairs at most five apart, by trying every partner of the first."""
    if len(minutes) < 2:
        return 0
    first, rest = minutes[0], minutes[1:]
    return max([_most_pairs(rest)] + [1 + _most_pairs(rest[:i] + rest[i + 1 :]) for i, m in enumerate(rest) if abs(m - first) <= 5])


def test_shared_rides_match_a_search_of_all_pairings(spark):
    random.seed(4)
    trips, want = [], set()
    for row in range(1, 30):
        route = (LAT_ROW1 - 0.004491556 * (row - 1), LON_COL1, *SW)
        minutes = random.choices(range(40), k=random.randint(1, 8))
        trips += [_trip(at("08:00") + dt.timedelta(minutes=m), at("10:00"), route, medallion=str(i)) for i, m in enumerate(minutes)] * 2
        want.add((row, 1, 300, 1, len(minutes), _most_pairs(minutes)))
    got = set(map(tuple, timelines.shareable_rides(rides_df(spark, trips)).collect()))
    assert got == {w for w in want if w[-1]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_fares_are_near_the_true_ones(spark, data_root, folder):
    trips = read_trips(spark, str(data_root / folder))
    got = fares.fare_audit(trips).cache()
    day = F.to_date("dropoff_datetime")
    last = got.agg(F.min(day)).first()[0]
    paid = timelines.timed_rides(trips).where("fare_amount > 0 and trip_distance >= 0 and pickup_datetime < dropoff_datetime")
    usual = paid.where(day < F.lit(last)).agg(F.median("fare_amount")).first()[0]
    learned, plain, finite = got.agg(
        F.median(F.abs("excess")), F.median(F.abs(F.col("fare_amount") - usual)), F.max(F.abs("expected_fare")) < float("inf")
    ).first()
    assert learned <= 0.1 * plain and finite


def test_fares_without_an_earlier_day(spark):
    trips = [_trip(at("08:00"), at("08:10"), fare_amount=9.0), _trip(at("08:00", 3), at("08:10", 3), fare_amount=9.0)]
    assert fares.fare_audit(rides_df(spark, trips)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stands_halve_the_walks_to_busy_cells(spark, data_root, folder):
    trips = read_trips(spark, str(data_root / folder))
    got = stands.taxi_stands(trips).collect()
    points = stands.pickup_points(trips).cache()
    cell = [F.floor(F.col("x") / 500 + 0.5).alias("col"), F.floor(-F.col("y") / 500 + 0.5).alias("row")]
    busiest = points.groupBy(*cell).agg(F.sum("rides").alias("rides")).orderBy(F.desc("rides"), "row", "col").limit(50).collect()
    walk = F.array_min(F.array(*[F.hypot(F.col("x") - 500 * r["col"], F.col("y") + 500 * r["row"]) for r in busiest]))
    total, rides = points.agg(F.sum(walk * F.col("rides")), F.sum("rides")).first()
    assert [r.stand_id for r in sorted(got)] == list(range(1, 51)) and sum(r.rides for r in got) == rides
    assert sum(r.rides * (r.mean_walk or 0) for r in got) <= 0.5 * total


def test_few_pickup_points_are_the_stands(spark):
    trips = rides_df(spark, [_trip(at("08:00"), at("08:10"), (*start, *SW)) for start in (NW, NE, NE)])
    got = sorted(tuple(r)[1:] for r in stands.taxi_stands(trips).collect())
    assert got == sorted([(*NW, 1, 0.0), (*NE, 2, 0.0)])
    assert stands.taxi_stands(trips.limit(0)).count() == 0


def test_points_of_a_small_square_are_searched_as_one(spark):
    points = spark.createDataFrame([(1.0, 1.0, 3), (5.0, 1.0, 1), (50.0, 1.0, 2)], "x double, y double, rides long")
    assert sorted(tuple(r) for r in stands.squares(points).collect()) == [(2.0, 1.0, 4), (50.0, 1.0, 2)]


def test_rides_are_moved_once_for_each_side_of_a_shift(spark):
    plan = timelines.driver_shifts(rides_df(spark, [ride(at("00:10"), ROUTE_A)]))._jdf.queryExecution().executedPlan().toString()
    # Rides once for each side, the stretches of a driver's hours, and the sums of the hours.
    assert plan.count("Exchange hashpartitioning(") == 4


def test_both_sides_of_a_shift_share_one_shuffle_of_rides(spark):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = timelines.driver_shifts(rides_df(spark, [ride(at("00:10"), ROUTE_A)]))._jdf.queryExecution().executedPlan().toString()
    # Rides, the stretches of a driver's hours, and the sums of the hours.
    assert (plan.count("- Exchange hashpartitioning("), plan.count("- ReusedExchange")) == (3, 1)


def test_shifts_of_odd_rides(spark):
    late = _trip(at("22:30"), at("01:15", 2), hack_license="N", fare_amount=2.0)
    trips = [
        late,
        late,  # sent again
        _trip(at("22:30"), at("22:30"), hack_license="N", fare_amount=3.0),  # no length, in the hour of another
        _trip(at("03:00", 2), at("03:30", 2), hack_license="N", fare_amount=None),
        _trip(None, at("03:30"), hack_license="N"),
    ]
    (row,) = timelines.driver_shifts(rides_df(spark, trips)).collect()
    assert tuple(row) == ("N", at("22:30"), at("03:30", 2), 3, 195.0, 5.0)
    assert timelines.driver_shifts(rides_df(spark, trips[-1:])).count() == 0
