"""End-to-end batch compositions of the operators, DataFrame in, DataFrame out."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routegrid.config import DEFAULT_GRID, DEFAULT_WINDOWS, TOP_N, Grid, Windows
from routegrid.operators.cells import in_grid_rides
from routegrid.operators.ranking import top_routes
from routegrid.operators.windows import route_window_counts, window_counts
from routegrid.schema import ROUTE_COLUMNS
from routegrid.sources.sinks import write_ranked_csv

RIDE_INPUT = ["dropoff_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def project_rides(rides: DataFrame) -> DataFrame:
    """Only the drop-off time and the four coordinates matter for routing."""
    return rides.select(*RIDE_INPUT)


def routed_rides(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Usable rides reduced to their drop-off time and route."""
    return in_grid_rides(project_rides(rides), grid).select("dropoff_datetime", *ROUTE_COLUMNS)


def window_route_counts(
    rides: DataFrame, grid: Grid = DEFAULT_GRID, windows: Windows = DEFAULT_WINDOWS, best: int | None = None
) -> DataFrame:
    """Counts per window and route; with ``best``, of each window's best routes only."""
    return route_window_counts(routed_rides(rides, grid), windows, best)


def frequent_routes(
    rides: DataFrame, n: int = TOP_N, grid: Grid = DEFAULT_GRID, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Top ``n`` routes with ties in every sliding window."""
    ranked = top_routes(window_route_counts(rides, grid, windows, best=n), n)
    return ranked.select(
        "window_start", "window_end", *ROUTE_COLUMNS, "latest_dropoff", "ride_count", "route_rank"
    )


def frequent_routes_to_csv(rides: DataFrame, path: str, n: int = TOP_N) -> None:
    """The static job: rank and write headered CSV, refusing an existing folder."""
    write_ranked_csv(frequent_routes(rides, n), path)


def cell_window_counts(rides: DataFrame, end: str, windows: Windows = DEFAULT_WINDOWS, best: int | None = None) -> DataFrame:
    """Per sliding window and ``end`` cell ("pickup" or "dropoff"); with ``best``, the
    best cells of each window only."""
    return window_counts(routed_rides(rides), [f"{end}_row", f"{end}_col"], windows, best)

