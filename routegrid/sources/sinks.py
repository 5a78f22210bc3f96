"""Result sinks and their readers.

Ranked rows go to CSV part files with a header; leaderboard updates go to a
log with one folder per micro-batch, so a retried batch rewrites its own
folder instead of appending a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routegrid.functions.text import parse_window_label, update_line, window_label
from routegrid.operators.ranking import order_results
from routegrid.schema import ROUTE_COLUMNS, UPDATE_LOG_SCHEMA
from routegrid.session import path_exists

# Timestamps of written CSV keep microseconds, so a round trip is exact.
CSV_OUT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

RANKED_CSV_SCHEMA = T.StructType(
    [
        T.StructField("window", T.StringType()),
        T.StructField("pickup_row", T.IntegerType()),
        T.StructField("pickup_col", T.IntegerType()),
        T.StructField("dropoff_row", T.IntegerType()),
        T.StructField("dropoff_col", T.IntegerType()),
        T.StructField("latest_dropoff", T.TimestampType()),
        T.StructField("ride_count", T.LongType()),
        T.StructField("route_rank", T.IntegerType()),
    ]
)


def write_ranked_csv(ranked: DataFrame, path: str) -> None:
    """Writes ranked rows as headered CSV parts, window as ``[start,end]``.

    Rows are ordered by window, then rank (a range-partitioned sort, so every
    part file holds a contiguous slice). Fails if ``path`` already exists.
    """
    out = order_results(ranked).select(
        window_label(F.col("window_start"), F.col("window_end")).alias("window"),
        *ROUTE_COLUMNS,
        "latest_dropoff",
        "ride_count",
        "route_rank",
    )
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("timestampFormat", CSV_OUT_TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_ranked_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads every part file written by :func:`write_ranked_csv` into typed rows,
    ordered by window start, then rank, then route."""
    raw = (
        spark.read.schema(RANKED_CSV_SCHEMA)
        .option("header", True)
        .option("timestampFormat", CSV_OUT_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    start, end = parse_window_label(F.col("window"))
    typed = raw.select(
        start.alias("window_start"),
        end.alias("window_end"),
        *ROUTE_COLUMNS,
        "latest_dropoff",
        "ride_count",
        "route_rank",
    )
    return order_results(typed)


def write_log_batch(updates: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch of leaderboard updates to ``path/batch_id=N``.

    Overwriting the batch's own folder makes a retried batch idempotent.
    """
    updates.drop("batch_id").write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_log_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The updates that :func:`write_log_batch` wrote for one micro-batch."""
    schema = T.StructType([f for f in UPDATE_LOG_SCHEMA if f.name != "batch_id"])
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def write_lines_batch(updates: DataFrame, path: str, batch_id: int) -> None:
    """Appends one micro-batch of updates to a text log, one line each, in window order
    within a part file.

    The lines go to ``path/batch_id=N``, so a retried batch replaces its earlier ones.
    """
    lines = updates.sortWithinPartitions("window_start").select(update_line().alias("value"))
    lines.write.mode("overwrite").text(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_update_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text log with its batch, its window's start, and its slots:
    what follows the line's first tab."""
    schema = "batch_id long, window_start timestamp, slots string, line string"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    lines = spark.read.schema("value string, batch_id long").text(path)
    return lines.select(
        "batch_id",
        F.substring_index(F.substring_index("value", ",", 1), "(", -1).cast("timestamp").alias("window_start"),
        F.regexp_extract("value", r"^[^\t]*\t(.*)$", 1).alias("slots"),
        F.col("value").alias("line"),
    )


def read_update_log(spark: SparkSession, path: str, in_order: bool = True) -> DataFrame:
    """All part files of an update log as typed rows, ordered by window, batch and
    write time unless ``in_order`` is false (empty before any batch)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], UPDATE_LOG_SCHEMA)
    log = spark.read.schema(UPDATE_LOG_SCHEMA).parquet(path).select(*UPDATE_LOG_SCHEMA.fieldNames())
    return log.orderBy("window_start", "batch_id", "updated_at") if in_order else log
