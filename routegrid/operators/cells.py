"""Binning rides onto the grid and splitting usable rides from rejected ones.

All work is column expressions evaluated inside the scan's code-generated
stage: no shuffle, and only the columns a caller keeps are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegrid.config import DEFAULT_GRID, Grid
from routegrid.functions.columns import computed_once
from routegrid.functions.grid import cell_columns, coordinates_usable, in_grid
from routegrid.schema import ROUTE_COLUMNS

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def assign_cells(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Adds pickup_row, pickup_col, dropoff_row, dropoff_col to every ride.

    The indexes are computed once per row, so the grid filter and the reject
    reasons that follow read them instead of repeating the guarded arithmetic.
    """
    return computed_once(rides, rides.columns, [c.alias(n) for n, c in cell_columns(grid).items()])


def trip_cells(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every ride record with the grid cell of both ends; no range filter."""
    return assign_cells(trips, grid).select(
        "medallion", "pickup_datetime", "dropoff_datetime", "source_file", *ROUTE_COLUMNS
    )


def usable(grid: Grid = DEFAULT_GRID):
    """Predicate over a celled ride: drop-off time known and both ends in the grid."""
    return F.col("dropoff_datetime").isNotNull() & coordinates_usable() & in_grid(grid)


def in_grid_rides(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Rides usable for routing, with their cells; repeated records stay repeated."""
    return assign_cells(rides, grid).where(usable(grid))


def in_grid_trips(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return in_grid_rides(trips, grid).select(
        "medallion", "pickup_datetime", "dropoff_datetime", "source_file", *ROUTE_COLUMNS
    )


def rejected_trips(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Rides that cannot be routed, with the first reason that excludes them.

    Together with :func:`in_grid_trips` every input row appears exactly once.
    """
    celled = assign_cells(trips, grid)
    reason = (
        F.when(F.col("dropoff_datetime").isNull(), F.lit("no_time"))
        .when(~coordinates_usable(), F.lit("bad_point"))
        .when(~F.coalesce(in_grid(grid), F.lit(False)), F.lit("off_grid"))
    )
    return (
        celled.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("medallion", "dropoff_datetime", "source_file", *COORDINATES, "reason")
    )
