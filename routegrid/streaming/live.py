"""Incremental leaderboards with late rides dropped: the live route job.

Every sliding window has its counts in Spark's keyed, checkpointed state. A batch
(one delivered file) changes the state of the windows that its rides fall in and of no
others, and each of these windows gives its new leaderboard. A timer at the end of a
window frees its state once the watermark has passed it.

The watermark is the latest in-grid drop-off of all earlier batches minus the
delay, and epoch 0 for the first. A ride at or before it is dropped from every
window, including windows that are still open. Spark's own filter of late rows works
one batch behind, so the state function judges each drop-off time itself. Watermarks
are in whole milliseconds.

Updates are logged per batch under ``log/batch_id=<batch>``, and if asked for also as
text lines under ``lines/batch_id=<batch>``. A retried batch starts from the same
state and overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routegrid.config import DEFAULT_GRID, DEFAULT_WINDOWS, LATE_DELAY_MINUTES, TOP_N, Grid, Windows
from routegrid.operators.ranking import pad_slots
from routegrid.session import temporary_settings
from routegrid.sources.sinks import read_log_batch, read_update_log, write_lines_batch, write_log_batch
from routegrid.streaming.counts import best_routes


def window_updates(
    rides: DataFrame, n: int = TOP_N, grid: Grid = DEFAULT_GRID, windows: Windows = DEFAULT_WINDOWS, delay_minutes: int = LATE_DELAY_MINUTES
) -> DataFrame:
    """A stream of leaderboards: per batch, one for each window with an accepted ride."""
    best = best_routes(rides, n, grid, windows, delay_minutes)
    return best.select("window_start", "window_end", pad_slots(F.col("routes"), n).alias("top"))


class UpdateLog:
    """The ``foreachBatch`` function: stamps a batch's leaderboards and logs them."""

    def __init__(self, out: str, text: bool = False):
        self.out = out.rstrip("/")
        self.text = text

    def __call__(self, boards: DataFrame, batch_id: int) -> None:
        stamped = boards.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "window_start", "window_end", "top", F.current_timestamp().alias("updated_at")
        )
        write_log_batch(stamped, f"{self.out}/log", batch_id)
        if self.text:
            # Rendered from the log, so both carry the same stamps.
            write_lines_batch(read_log_batch(boards.sparkSession, f"{self.out}/log", batch_id), f"{self.out}/lines", batch_id)


def start_live_leaderboards(
    rides: DataFrame,
    out: str,
    checkpoint: str,
    n: int = TOP_N,
    available_now: bool = True,
    text: bool = False,
    **params,
) -> StreamingQuery:
    """Starts the live job on a ride stream; updates go to ``out/log``, and with
    ``text`` also to ``out/lines``."""
    writer = (
        window_updates(rides, n, **params)
        .writeStream.outputMode("update")
        .foreachBatch(UpdateLog(out, text))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    # Batches without a file would take numbers of their own; timers wait for the next file.
    with temporary_settings(rides.sparkSession, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        return writer.start()


def read_live_log(spark: SparkSession, out: str) -> DataFrame:
    """All leaderboard updates the live job has written."""
    return read_update_log(spark, f"{out.rstrip('/')}/log").select(
        "batch_id", "window_start", "window_end", "top", "updated_at"
    )
