"""Laws the jobs must satisfy on the given tables, and plan-shape checks."""

from __future__ import annotations

import io
import contextlib

from pyspark.sql import functions as F

from routegrid.operators import approx, cells, lateness
from routegrid.operators.ranking import leaderboards
from routegrid.plans import jobs, pipelines
from routegrid.sources.rides import read_trips


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_every_row_is_kept_or_rejected_once(spark, small_dir):
    trips = read_trips(spark, small_dir)
    kept = cells.in_grid_trips(trips).count()
    rejected = cells.rejected_trips(trips).count()
    assert kept + rejected == trips.count()


def test_window_counts_sum_to_thirty_per_ride(spark, small_dir):
    trips = read_trips(spark, small_dir)
    rides = cells.in_grid_trips(trips).count()
    total = pipelines.window_route_counts(trips).agg(F.sum("ride_count")).first()[0]
    assert total == 30 * rides


def test_minute_counts_rebuild_window_counts(spark, small_dir):
    trips = read_trips(spark, small_dir)
    minutes = jobs.minute_route_counts(spark, small_dir)
    rebuilt = (
        minutes.select(F.window("minute", "30 minutes", "1 minute").start.alias("window_start"), "pickup_row", "pickup_col",
                       "dropoff_row", "dropoff_col", "ride_count", "latest_dropoff")
        .groupBy("window_start", "pickup_row", "pickup_col", "dropoff_row", "dropoff_col")
        .agg(F.sum("ride_count").alias("ride_count"), F.max("latest_dropoff").alias("latest_dropoff"))
    )
    direct = pipelines.window_route_counts(trips).drop("window_end")
    assert rebuilt.exceptAll(direct.select(rebuilt.columns)).count() == 0
    assert direct.select(rebuilt.columns).exceptAll(rebuilt).count() == 0


def test_repartitioned_input_changes_nothing(spark, small_dir):
    trips = read_trips(spark, small_dir)
    a = pipelines.frequent_routes(trips)
    b = pipelines.frequent_routes(trips.repartition(7, "medallion"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_accepted_rides_and_losses_add_up(spark, small_dir):
    trips = read_trips(spark, small_dir)
    loss = lateness.late_loss_by_window(trips).agg(F.sum("rides"), F.sum("accepted"), F.sum("dropped")).first()
    judged = lateness.late_rides(trips)
    assert loss[0] == 30 * judged.count()
    assert loss[1] == 30 * judged.where("accepted").count()
    assert loss[0] == loss[1] + loss[2]
    progress = lateness.watermark_progress(trips).orderBy("batch_id").collect()
    marks = [p.watermark for p in progress]
    assert marks == sorted(marks)
    assert all(p.in_grid == p.accepted + p.late for p in progress)


def test_without_late_rides_live_equals_static(spark, small_dir):
    # One delivery file: nothing can be late, so the live leaderboards are the static ones.
    trips = read_trips(spark, small_dir).withColumn("source_file", F.lit("all.csv"))
    static = leaderboards(pipelines.window_route_counts(trips)).select("window_start", "top")
    live = lateness.live_leaderboards(trips).select("window_start", "top")
    assert static.exceptAll(live).count() == 0 and live.exceptAll(static).count() == 0


def test_flagship_plan_limits_each_window_and_stays_in_the_jvm(spark, small_dir):
    plan = _plan(pipelines.frequent_routes(read_trips(spark, small_dir)))
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<dropoff_datetime:timestamp,pickup_longitude:double,pickup_latitude:double,dropoff_longitude:double,dropoff_latitude:double>" in plan


def test_distinct_routes_estimate_is_within_five_percent(spark, small_dir):
    trips = read_trips(spark, small_dir)
    rides = pipelines.routed_rides(trips)
    est = approx.distinct_routes_approx(rides)
    exact = pipelines.window_route_counts(trips).groupBy("window_start").agg(F.count(F.lit(1)).alias("exact"))
    joined = est.join(exact, "window_start", "full").collect()
    assert all(r.exact is not None and r.est_routes is not None for r in joined)
    assert all(abs(r.est_routes - r.exact) <= 0.05 * r.exact for r in joined)


def test_heavy_routes_meet_their_error_bound(spark, small_dir):
    eps = 0.05
    trips = read_trips(spark, small_dir)
    rides = pipelines.routed_rides(trips).repartition(6)
    est = approx.frequent_routes_approx(rides, eps=eps).collect()
    counts = pipelines.window_route_counts(trips).collect()
    exact, totals, by_window = {}, {}, {}
    for c in counts:
        key = (c.window_start, c.pickup_row, c.pickup_col, c.dropoff_row, c.dropoff_col)
        exact[key] = c.ride_count
        totals[c.window_start] = totals.get(c.window_start, 0) + c.ride_count
        by_window.setdefault(c.window_start, {})[key] = c.ride_count
    returned = {}
    for e in est:
        key = (e.window_start, e.pickup_row, e.pickup_col, e.dropoff_row, e.dropoff_col)
        assert abs(e.est_count - exact.get(key, 0)) <= eps * totals[e.window_start]
        returned.setdefault(e.window_start, set()).add(key)
    for w, routes in by_window.items():
        assert len(returned.get(w, ())) <= 10
        c10 = sorted(routes.values(), reverse=True)[9] if len(routes) >= 10 else 0
        must = [k for k, v in routes.items() if v >= c10 + 2 * eps * totals[w]]
        assert set(must) <= returned.get(w, set())


def test_shared_aggregation_equals_separate_leaderboards(spark, data_root):
    from routegrid.operators.ranking import leaderboards as boards

    trips = read_trips(spark, str(data_root / "odd"))
    shared = lateness.static_vs_live(trips)
    separate = lateness.live_static_differences(
        boards(pipelines.window_route_counts(trips)), lateness.live_leaderboards(trips)
    )
    assert shared.count() > 0
    assert shared.exceptAll(separate).count() == 0 and separate.exceptAll(shared).count() == 0
