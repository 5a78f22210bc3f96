"""Ride sources: headerless CSV read by position, and state expiry of the live job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import ROUTE_A, ROUTE_B, at, canonical_rows, ride, rides_df
from routegrid.schema import RIDE_COLUMNS
from routegrid.session import work_dir
from routegrid.sources.rides import read_rides, read_trips, stream_rides
from routegrid.streaming.live import read_live_log, start_live_leaderboards


def test_csv_rides_round_trip(spark, small_dir):
    trips = read_trips(spark, small_dir).select(*RIDE_COLUMNS)
    out = work_dir(spark, "rides-csv")
    (
        trips.write.option("header", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    back = read_rides(spark, out)
    assert back.columns == RIDE_COLUMNS
    assert back.count() == trips.count()
    # Floats print with their shortest form and read back equal; doubles likewise.
    assert canonical_rows(back.collect()) == canonical_rows(trips.collect())


def test_csv_stream_feeds_the_live_job(spark):
    out = work_dir(spark, "csv-stream")
    landing = f"{out}/landing"
    rows = [ride(at("00:10"), ROUTE_A), ride(at("00:11"), ROUTE_B)]
    rides_df(spark, rows).select(*RIDE_COLUMNS).coalesce(1).write.option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(landing)
    start_live_leaderboards(stream_rides(spark, landing), out, f"{out}/cp", 3).awaitTermination()
    log = read_live_log(spark, out)
    assert log.count() == 31  # windows 23:41 .. 00:11
    first = log.where(F.col("window_start") == at("00:00")).first()
    assert [s.ride_count for s in first.top] == [1, 1, -1]


def ride_schema():
    from routegrid.schema import DELIVERED_RIDE_SCHEMA
    return DELIVERED_RIDE_SCHEMA
