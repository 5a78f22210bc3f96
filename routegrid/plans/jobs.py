"""Named jobs over a folder of tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``trips.parquet``, ``trip_lines.parquet`` and
``board_updates.parquet``. Every job reads whole tables, sets the session to
UTC (ride stamps are the feed's wall clock) and returns a DataFrame; jobs
that must write (CSV results, stream logs) write under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routegrid.config import TOP_N
from routegrid.operators import (
    approx,
    backfill,
    boards,
    cells,
    duplicates,
    fares,
    forecast,
    lateness,
    ranking,
    stands,
    taxis,
    timelines,
    windows,
)
from routegrid.plans import pipelines
from routegrid.schema import ROUTE_COLUMNS
from routegrid.session import remove_own_folder, stored, temporary_settings, use_utc, work_dir
from routegrid.sources import lines, replay
from routegrid.sources import rides as sources
from routegrid.sources.sinks import read_ranked_csv, read_update_lines, read_update_log
from routegrid.streaming import ingest, live, snapshot


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sources.read_trips(spark, data_dir)


# --- grid -------------------------------------------------------------------


def trip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ends of every ride record binned onto the grid."""
    return cells.trip_cells(_trips(spark, data_dir))


def in_grid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride records usable for routing."""
    return cells.in_grid_trips(_trips(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride records unusable for routing, with the reason."""
    return cells.rejected_trips(_trips(spark, data_dir))


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride records delivered more than once."""
    return duplicates.repeated_trips(_trips(spark, data_dir))


# --- counting and ranking ---------------------------------------------------


def route_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window and route: rides and latest drop-off."""
    return pipelines.window_route_counts(_trips(spark, data_dir))


def minute_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and route: rides and latest drop-off."""
    return windows.minute_route_counts(pipelines.routed_rides(_trips(spark, data_dir)))


def route_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route of every window with its rank."""
    return ranking.rank_all_routes(pipelines.routed_rides(_trips(spark, data_dir)))


def top_routes_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most ten routes per window, full ties broken by route."""
    return ranking.top_routes_exact(pipelines.window_route_counts(_trips(spark, data_dir), best=TOP_N), TOP_N)


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One padded ten-slot leaderboard per window."""
    return ranking.leaderboards(pipelines.window_route_counts(_trips(spark, data_dir), best=TOP_N), TOP_N)


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The static job: top ten routes with ties per window, written as CSV.

    Returns the written result, read back as typed rows.
    """
    out = work_dir(spark, "frequent_routes")
    pipelines.frequent_routes_to_csv(_trips(spark, data_dir), out, TOP_N)
    return read_ranked_csv(spark, out)


def merge_ranked_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the static job, then merges its CSV part files in window and rank order."""
    return frequent_routes(spark, data_dir)


def frequent_routes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten routes with ties per clock hour."""
    counts = windows.tumbling_route_counts(pipelines.routed_rides(_trips(spark, data_dir)), 60)
    return ranking.top_routes(counts, TOP_N).select(
        "window_start", "window_end", *ROUTE_COLUMNS, "latest_dropoff", "ride_count", "route_rank"
    )


def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-input ranking of routes."""
    return ranking.route_totals(pipelines.routed_rides(_trips(spark, data_dir)))


def _busiest_cells(spark: SparkSession, data_dir: str, end: str) -> DataFrame:
    counts = pipelines.cell_window_counts(_trips(spark, data_dir), end, best=TOP_N)
    return ranking.top_routes(counts, TOP_N, name="cell_rank")


def busiest_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten pick-up cells with ties per window."""
    return _busiest_cells(spark, data_dir, "pickup")


def busiest_dropoff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten drop-off cells with ties per window."""
    return _busiest_cells(spark, data_dir, "dropoff")


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: rides, routes, top count, ties at the cut, padding."""
    return ranking.window_summary(pipelines.window_route_counts(_trips(spark, data_dir)), TOP_N)


def cell_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and cell: rides leaving minus rides arriving."""
    return windows.cell_flow_balance(pipelines.routed_rides(_trips(spark, data_dir)))


def distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routes per window from mergeable sketches."""
    return approx.distinct_routes_approx(pipelines.routed_rides(_trips(spark, data_dir)))


def frequent_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy routes per window from mergeable frequent-item summaries."""
    return approx.frequent_routes_approx(pipelines.routed_rides(_trips(spark, data_dir)))


# --- taxis ---------------------------------------------------------------------


def empty_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where taxis drive empty between two rides, how often and after what wait."""
    return taxis.empty_moves(_trips(spark, data_dir))


def profitable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every minute, the ten cells where an empty taxi earns best."""
    return taxis.profitable_areas(_trips(spark, data_dir))


def pickup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last day's rides per pick-up cell and hour: expected from earlier days, and true."""
    return forecast.pickup_forecast(_trips(spark, data_dir))


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: how many pairs of rides could have shared a taxi."""
    return timelines.shareable_rides(_trips(spark, data_dir))


def taxi_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty places for taxi stands with a short walk for passengers."""
    return stands.taxi_stands(_trips(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driver's working shifts, with busy minutes and income."""
    return timelines.driver_shifts(_trips(spark, data_dir))


def fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last day's rides against the fare that earlier days lead to expect."""
    return fares.fare_audit(_trips(spark, data_dir))


def medallion_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medallions with several rides under way at the same time."""
    return timelines.medallion_conflicts(_trips(spark, data_dir))


# --- the live job's lateness rule, as batch jobs -----------------------------


def late_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-grid ride with its micro-batch, watermark and acceptance."""
    return lateness.late_rides(_trips(spark, data_dir))


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, in-grid, accepted, late and the watermarks."""
    return lateness.watermark_progress(_trips(spark, data_dir))


def accepted_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and route, counts over accepted rides only."""
    return lateness.accepted_route_counts(_trips(spark, data_dir))


def late_loss_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: rides counted and dropped as late by the live job."""
    return lateness.late_loss_by_window(_trips(spark, data_dir))


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: how many minutes behind the watermark the dropped rides were."""
    return lateness.route_delay_profile(_trips(spark, data_dir))


def live_updates_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: accepted rides and windows updated."""
    return lateness.live_updates_per_batch(_trips(spark, data_dir))


def live_static_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose final live leaderboard differs from the static one."""
    return lateness.static_vs_live(_trips(spark, data_dir), TOP_N)


# --- the leaderboard update log ---------------------------------------------


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sources.read_board_updates(spark, data_dir)


def merge_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole update log in window, batch and write-time order."""
    return boards.merge_update_log(_log(spark, data_dir))


def latest_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest leaderboard of each window."""
    return boards.latest_leaderboards(_log(spark, data_dir))


def distinct_board_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update log without retried copies."""
    return boards.distinct_board_updates(_log(spark, data_dir))


def board_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled slots of the newest leaderboards, one row each."""
    return boards.board_entries(_log(spark, data_dir))


def leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates where a window's leading route changed."""
    return boards.leader_changes(_log(spark, data_dir))


def board_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose count in a window fell from one batch to a later one."""
    return boards.board_setbacks(_log(spark, data_dir))


def format_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update as a text line of the log format."""
    return boards.format_update_log(_log(spark, data_dir))


# --- raw CSV lines ------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sources.read_trip_lines_table(spark, data_dir)


def read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient positional read of raw lines."""
    return lines.read_trip_lines(_lines(spark, data_dir))


def load_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the lines that pass the ingest check."""
    return lines.load_trip_lines(_lines(spark, data_dir))


def bad_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail the ingest check, with the reason."""
    return lines.bad_trip_lines(_lines(spark, data_dir))


def ingest_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: lines read, skipped, loaded and quarantined."""
    return lines.ingest_file_summary(_lines(spark, data_dir))


def backfill_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds the backlog of raw lines into the top ten routes of all windows, with every
    route's backlog rides and previous rank.

    Bad lines go to a quarantine with their reason. The new ranking is written in
    window and rank order, and returned as it was written.
    """
    out = work_dir(spark, "backfill")
    raw, rides = _lines(spark, data_dir), _trips(spark, data_dir)
    lines.bad_trip_lines(raw).write.parquet(f"{out}/quarantine")
    backlog = stored(pipelines.routed_rides(lines.load_trip_lines(raw)), "backlog")
    ranked = stored(pipelines.frequent_routes(rides), "ranked")
    restated = backfill.backfill_ranking(pipelines.routed_rides(rides), backlog, ranked)
    ranking.order_results(restated).write.parquet(f"{out}/ranked")
    return ranking.order_results(spark.read.schema(restated.schema).parquet(f"{out}/ranked"))


# --- streams, replayed over the stored tables --------------------------------


#: Writes checkpoint files by plain renames. The default also keeps apart several runs that share
#: a checkpoint, which costs a fifth of a small micro-batch; a replay has one of its own.
PLAIN_CHECKPOINTS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def _replay(spark: SparkSession, table: DataFrame, name: str, start: Callable[[DataFrame, str, str], StreamingQuery]) -> str:
    """Runs a stream over ``table``, one delivery file per micro-batch, until all are
    consumed. ``start`` takes the stream, an output folder and a checkpoint folder.
    Returns the output folder; the staged copy of the table is removed."""
    out = work_dir(spark, name)
    staged = replay.stage_deliveries(table, f"{out}/deliveries")
    stream = replay.stream_deliveries(spark, staged, table.schema)
    # State partitions are fixed at the first start; size them to the cluster.
    settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.checkpointFileManagerClass": PLAIN_CHECKPOINTS,
    }
    with temporary_settings(spark, settings):
        start(stream, out, f"{out}/checkpoint").awaitTermination()
    remove_own_folder(spark, staged)
    return out


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the route streams need of every delivered ride."""
    return _trips(spark, data_dir).select(*pipelines.RIDE_INPUT, "source_file")


def frequent_routes_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job over trips; returns every leaderboard update it logged."""
    out = _replay(spark, _deliveries(spark, data_dir), "frequent_routes_live", live.start_live_leaderboards)
    return live.read_live_log(spark, out)


def live_latest_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the live job over all of trips, then reduces its log to the newest
    leaderboard of every window."""
    out = _replay(spark, _deliveries(spark, data_dir), "live_latest_leaderboards", live.start_live_leaderboards)
    log = read_update_log(spark, f"{out}/log", in_order=False)
    return boards.latest_leaderboards(log).select("batch_id", "window_start", "window_end", "top")


def live_update_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job over trips, appending each batch's updates to a text log; returns
    the log's lines."""
    out = _replay(spark, _deliveries(spark, data_dir), "live_update_lines", partial(live.start_live_leaderboards, text=True))
    return read_update_lines(spark, f"{out}/lines")


def frequent_routes_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot job over trips; returns the result published after the last batch."""
    out = _replay(spark, _deliveries(spark, data_dir), "frequent_routes_snapshot", snapshot.start_snapshot)
    return snapshot.read_snapshot(spark, out)


def merge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the snapshot job, then merges the part files of its last published result
    in window, rank and route order."""
    return frequent_routes_snapshot(spark, data_dir)


def format_snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot job publishing text lines; returns the last published text."""

    def start(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
        return snapshot.start_snapshot(stream, out, checkpoint, text_path=f"{out}/text")

    out = _replay(spark, _deliveries(spark, data_dir), "format_snapshot_lines", start)
    return spark.read.text(f"{out}/text").select(F.col("value").alias("line"))


def stream_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ingest over trip_lines; returns the typed table after the last batch."""
    out = _replay(spark, _lines(spark, data_dir), "stream_trip_lines", ingest.start_line_ingest)
    return ingest.read_ingested(spark, out, "good")
