"""Grid binning as built-in column expressions (no Python per row).

An index is ``floor((x - origin) / step + 0.5) + 1``: the nearest cell
centre, with a point exactly half a step between two centres going to the
higher index. ``round`` would send negative halves the other way, so it is
not used. Null, NaN, infinite or huge coordinates give a null index instead of
an error, so dirty input never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routegrid.config import DEFAULT_GRID, Grid

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1
# Beyond this the offset cannot be an int index; also excludes +-Infinity.
_SAFE_OFFSET = 1e15


def finite(c: Column) -> Column:
    """True when ``c`` is a non-null, finite number."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def cell_index(coord: Column, origin: float, step: float) -> Column:
    """1-based cell index of a coordinate along one axis, or null."""
    offset = (coord - F.lit(origin)) / F.lit(step) + F.lit(0.5)
    as_long = F.floor(offset) + F.lit(1)
    fits = (as_long >= F.lit(_INT_MIN)) & (as_long <= F.lit(_INT_MAX))
    safe = finite(coord) & (F.abs(offset) < F.lit(_SAFE_OFFSET))
    return F.when(safe, F.when(fits, as_long.cast("int")))


def row_of(latitude: Column, grid: Grid = DEFAULT_GRID) -> Column:
    return cell_index(latitude, grid.origin_lat, grid.lat_step)


def col_of(longitude: Column, grid: Grid = DEFAULT_GRID) -> Column:
    return cell_index(longitude, grid.origin_lon, grid.lon_step)


def cell_columns(grid: Grid = DEFAULT_GRID) -> dict[str, Column]:
    """The four route indexes of a ride, keyed by output column name."""
    return {
        "pickup_row": row_of(F.col("pickup_latitude"), grid),
        "pickup_col": col_of(F.col("pickup_longitude"), grid),
        "dropoff_row": row_of(F.col("dropoff_latitude"), grid),
        "dropoff_col": col_of(F.col("dropoff_longitude"), grid),
    }


def in_grid(grid: Grid = DEFAULT_GRID) -> Column:
    """All four indexes present and inside the grid."""
    rows = [F.col("pickup_row"), F.col("dropoff_row")]
    cols = [F.col("pickup_col"), F.col("dropoff_col")]
    cond = F.lit(True)
    for c in rows:
        cond = cond & c.between(1, grid.rows)
    for c in cols:
        cond = cond & c.between(1, grid.cols)
    return cond


def coordinates_usable() -> Column:
    """All four coordinates are finite numbers."""
    cond = F.lit(True)
    for name in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"):
        cond = cond & finite(F.col(name))
    return cond


def route_key(grid: Grid = DEFAULT_GRID) -> Column:
    """The four indexes of an in-grid route packed into one bigint."""
    bits = max(grid.rows, grid.cols).bit_length()
    key = F.lit(0).cast("bigint")
    for name in ("pickup_row", "pickup_col", "dropoff_row", "dropoff_col"):
        key = F.shiftleft(key, bits) + F.col(name).cast("bigint")
    return key


def route_of_key(key: Column, grid: Grid = DEFAULT_GRID) -> list[Column]:
    """The four named indexes that :func:`route_key` packed."""
    bits = max(grid.rows, grid.cols).bit_length()
    names = ("pickup_row", "pickup_col", "dropoff_row", "dropoff_col")
    return [
        F.shiftright(key, bits * (3 - i)).bitwiseAND(F.lit((1 << bits) - 1)).cast("int").alias(name)
        for i, name in enumerate(names)
    ]
