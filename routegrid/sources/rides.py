"""Ride sources: Parquet tables and headerless CSV files, static or streaming.

The schema is always given, never inferred, so a stray header or a dirty
field turns into nulls in one row instead of changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routegrid.schema import DELIVERED_RIDE_SCHEMA, RIDE_SCHEMA, TRIP_LINES_SCHEMA, UPDATE_LOG_SCHEMA

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride records as delivered (17 fields plus ``source_file``)."""
    return spark.read.schema(DELIVERED_RIDE_SCHEMA).parquet(table_path(data_dir, "trips"))


def read_trip_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines of delivered files: ``source_file``, ``line_no``, ``line``."""
    return spark.read.schema(TRIP_LINES_SCHEMA).parquet(table_path(data_dir, "trip_lines"))


def read_board_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A leaderboard update log stored as one table."""
    return spark.read.schema(UPDATE_LOG_SCHEMA).parquet(table_path(data_dir, "board_updates"))


def _csv_reader(reader):
    return (
        reader.schema(RIDE_SCHEMA)
        .option("header", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("mode", "PERMISSIVE")
    )


def read_rides(spark: SparkSession, path: str) -> DataFrame:
    """Scans a folder of headerless ride CSV files bound by position to the 17 fields."""
    return _csv_reader(spark.read).csv(path)


def stream_rides(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Watches a folder of ride CSV files; each new file (by default) is one micro-batch."""
    reader = _csv_reader(spark.readStream)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(path)
