import datetime as dt

from pyspark.sql import functions as F

from routegrid import programs
from routegrid.operators import approx, lateness
from routegrid.operators.windows import route_window_counts
from routegrid.sources.rides import read_trips
from routegrid.sources.sinks import read_ranked_csv
from routegrid.streaming.live import read_live_log
from routegrid.streaming.snapshot import read_snapshot

# An invented ride record in the feed's format.
RIDE = "m,h,2025-06-02 08:00:00,2025-06-02 08:{:02d}:00,60,1.0,-73.98,40.75,-73.97,40.76,CSH,5,0,0,0,0,5\n"


def test_every_pipeline_runs_from_a_folder_of_files(spark, tmp_path):
    rides = tmp_path / "rides"
    rides.mkdir()
    (rides / "a.csv").write_text("".join(RIDE.format(m) for m in (10, 10, 11)))
    for pipeline in ("static", "snapshot", "live"):
        programs.main([pipeline, str(rides), str(tmp_path / pipeline)])
    for ranked in (read_ranked_csv(spark, str(tmp_path / "static")), read_snapshot(spark, str(tmp_path / "snapshot"))):
        rows = ranked.collect()
        assert len(rows) == 31 and max(r.ride_count for r in rows) == 3
        assert [r.window_start for r in rows] == sorted(r.window_start for r in rows)
    log = read_live_log(spark, str(tmp_path / "live")).collect()
    assert len(log) == 31 and max(r.top[0].ride_count for r in log) == 3


def _rides(spark, count):
    """Rides of one hour over many routes, a few of them frequent."""
    minute, n_th = F.col("id") % 60, F.floor(F.col("id") / 60)
    return spark.range(count).select(
        (F.lit(dt.datetime(2025, 6, 2)).cast("timestamp") + F.make_interval(mins=minute.cast("int"))).alias("dropoff_datetime"),
        F.when(n_th % 3 == 0, 1 + n_th % 5).otherwise(1 + n_th % 290).cast("int").alias("pickup_row"),
        F.when(n_th % 3 == 0, 7).otherwise(1 + n_th % 283).cast("int").alias("pickup_col"),
        F.lit(300).alias("dropoff_row"),
        F.lit(1).alias("dropoff_col"),
    )


def test_approximate_counts_keep_their_error(spark):
    rides = _rides(spark, 120_000)
    keys = ["window_start", "pickup_row", "pickup_col", "dropoff_row", "dropoff_col"]
    exact = route_window_counts(rides)
    total = exact.groupBy("window_start").agg(F.sum("ride_count").alias("rides"))
    found = approx.frequent_routes_approx(rides).join(exact, keys, "left").join(total, "window_start").collect()
    assert len(found) == 89 * 10
    assert all(abs(r.est_count - (r.ride_count or 0)) <= 0.001 * r.rides for r in found)


def test_rides_are_not_shuffled_to_meet_their_watermark(spark, small_dir):
    plan = lateness.late_rides(read_trips(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
