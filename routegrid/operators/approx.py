"""Approximate per-window route statistics from mergeable summaries.

Distinct routes: one HyperLogLog sketch per slide unit (minute), unioned over
the units of each window, so raw rides are never expanded into windows.

Heavy routes: one frequent-items sketch per slide unit, combined per window. A
sketch that tracks ``m`` routes is off by at most ``2.625 / m`` of the rides it
has seen, so its size follows from the wanted error, not from the number of routes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegrid.config import DEFAULT_GRID, DEFAULT_WINDOWS, TOP_N, Grid, Windows
from routegrid.functions.grid import route_key, route_of_key
from routegrid.operators.windows import slide_unit

#: A sketch of this many tracked routes, divided by the error, keeps that error.
_ERROR_BY_ITEMS = 2.625


def distinct_routes_approx(
    rides: DataFrame, windows: Windows = DEFAULT_WINDOWS, lg_config_k: int = 14, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Estimated number of distinct routes per window (relative error about 0.8%)."""
    units = (
        rides.select(slide_unit(F.col("dropoff_datetime"), windows).alias("unit"), route_key(grid).alias("route"))
        .groupBy("unit")
        .agg(F.hll_sketch_agg("route", lg_config_k).alias("sketch"))
    )
    per_window = units.select(F.window("unit", windows.size, windows.slide).alias("w"), "sketch").groupBy(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")
    ).agg(F.hll_union_agg("sketch").alias("sketch"))
    return per_window.select(
        "window_start", "window_end", F.hll_sketch_estimate("sketch").cast("bigint").alias("est_routes")
    )


def frequent_routes_approx(
    rides: DataFrame,
    eps: float = 0.001,
    n: int = TOP_N,
    windows: Windows = DEFAULT_WINDOWS,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """At most ``n`` routes per window with ``|est_count - count| <= eps * rides``."""
    if windows.size_minutes % windows.slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    tracked = math.ceil(_ERROR_BY_ITEMS / eps)
    units = (
        rides.select(slide_unit(F.col("dropoff_datetime"), windows).alias("unit"), route_key(grid).alias("route"))
        .groupBy("unit")
        .agg(F.expr(f"approx_top_k_accumulate(route, {tracked})").alias("sketch"))
    )
    per_window = units.select(F.window("unit", windows.size, windows.slide).alias("w"), "sketch").groupBy("w").agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")
    )
    found = per_window.select("w", F.expr(f"inline(approx_top_k_estimate(sketch, {n}))").alias("route", "est_count"))
    return found.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *route_of_key(F.col("route"), grid),
        F.col("est_count").cast("bigint").alias("est_count"),
    )
