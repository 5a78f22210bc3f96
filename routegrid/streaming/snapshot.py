"""A ranking snapshot republished after every delivered file.

Spark's checkpointed state keeps the rides of every window, counted per minute and route in
blocks of neighbouring windows; nothing is ever late here. A batch gives, for the windows
that its rides fall in, the best of the routes that it has rides of, counted over all rides
so far. They are ranked with the published rows: scores only grow, so no other route can
enter a top ``n``. After each micro-batch the whole published result is replaced by a new
version.

Layout under the output folder: ``published/v=<batch>`` (Parquet, one
complete version per batch), ``LATEST`` (the newest complete version), and
optionally a text rendering overwritten after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routegrid.config import DEFAULT_GRID, DEFAULT_WINDOWS, SNAPSHOT_TOP_N, Grid, Windows
from routegrid.functions.text import ranked_row_line
from routegrid.operators.ranking import order_results, top_routes
from routegrid.schema import ROUTE_COLUMNS
from routegrid.session import path_exists, remove_own_folder, temporary_settings
from routegrid.streaming.counts import best_routes
from routegrid.streaming.markers import read_marker, write_marker

RANKED_COLUMNS = ["window_start", "window_end", *ROUTE_COLUMNS, "latest_dropoff", "ride_count", "route_rank"]

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        *[T.StructField(c, T.IntegerType()) for c in ROUTE_COLUMNS],
        T.StructField("latest_dropoff", T.TimestampType()),
        T.StructField("ride_count", T.LongType()),
        T.StructField("route_rank", T.IntegerType()),
    ]
)


def running_best_routes(
    rides: DataFrame, n: int = SNAPSHOT_TOP_N, grid: Grid = DEFAULT_GRID, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """A stream of the best routes of each batch and window, counted over all rides seen so
    far: one row for each route."""
    best = best_routes(rides, n, grid, windows, updates=True)
    return best.select("window_start", "window_end", F.inline("routes"))


#: A stream plans without adaptive execution, which would change its number of state partitions.
#: Publishing holds no state, so its tasks and part files can follow the size of the result.
ADAPTIVE = {"spark.sql.adaptive.enabled": "true"}


class SnapshotPublisher:
    """The ``foreachBatch`` function: re-rank touched windows, publish a new version."""

    def __init__(self, out: str, n: int = SNAPSHOT_TOP_N, text_path: str | None = None):
        self.out = out.rstrip("/")
        self.n = n
        self.text_path = text_path
        self._line = ranked_row_line().alias("value") if text_path else None
        self._own_versions: list[int] = []

    def version_path(self, batch_id: int) -> str:
        return f"{self.out}/published/v={batch_id}"

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], PUBLISHED_SCHEMA)
        if not path_exists(spark, self.version_path(batch_id - 1)):
            raise FileNotFoundError(f"batch {batch_id} needs the result of the batch before it: {self.version_path(batch_id - 1)}")
        return spark.read.schema(PUBLISHED_SCHEMA).parquet(self.version_path(batch_id - 1))

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        previous = self._previous(spark, batch_id)
        with temporary_settings(spark, ADAPTIVE):
            self._publish(spark, previous, updated, batch_id)
        self._own_versions.append(batch_id)
        for v in [v for v in self._own_versions if v < batch_id - 1]:
            remove_own_folder(spark, self.version_path(v))
            self._own_versions.remove(v)

    def _publish(self, spark: SparkSession, previous: DataFrame, changed: DataFrame, batch_id: int) -> None:
        # An updated route may also have a published row, with a lower count.
        rows = previous.drop("route_rank").unionByName(changed).repartition("window_start")
        current = rows.groupBy("window_start", "window_end", *ROUTE_COLUMNS).agg(
            F.max("latest_dropoff").alias("latest_dropoff"), F.max("ride_count").alias("ride_count")
        )
        version = top_routes(current, self.n).select(*RANKED_COLUMNS)
        version.write.mode("overwrite").parquet(self.version_path(batch_id))
        write_marker(spark, f"{self.out}/LATEST", {"version": batch_id})
        if self.text_path:
            published = spark.read.schema(PUBLISHED_SCHEMA).parquet(self.version_path(batch_id))
            # Every part file is in order; a window is in one of them.
            lines = published.sortWithinPartitions("window_start", "route_rank", *ROUTE_COLUMNS).select(self._line)
            lines.write.mode("overwrite").text(self.text_path)


def start_snapshot(
    rides: DataFrame,
    out: str,
    checkpoint: str,
    n: int = SNAPSHOT_TOP_N,
    text_path: str | None = None,
    available_now: bool = True,
    grid: Grid = DEFAULT_GRID,
    windows: Windows = DEFAULT_WINDOWS,
) -> StreamingQuery:
    """Starts the snapshot job on a ride stream."""
    best = running_best_routes(rides, n, grid, windows)
    writer = (
        best.writeStream.outputMode("update")
        .foreachBatch(SnapshotPublisher(out, n, text_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete published version, ordered by window, rank and route."""
    marker = read_marker(spark, f"{out.rstrip('/')}/LATEST")
    if marker is None:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return order_results(spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{out.rstrip('/')}/published/v={marker['version']}"))
