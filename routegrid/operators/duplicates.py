"""Ride records delivered more than once.

Copies are rows equal in all 17 ride fields (null equals null, NaN equals
NaN, text compared exactly). Grouping is a partial plus final aggregate, so a
group with very many copies is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegrid.schema import RIDE_COLUMNS


def repeated_trips(trips: DataFrame) -> DataFrame:
    """One row per group of copies with more than one row."""
    groups = trips.groupBy(*RIDE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
    )
    return groups.where(F.col("copies") > 1).select(
        "medallion", "pickup_datetime", "dropoff_datetime", "copies", F.col("files").cast("bigint").alias("files")
    )
