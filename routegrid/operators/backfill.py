"""Folding a backlog of rides into windows that are already ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegrid.config import DEFAULT_WINDOWS, TOP_N, Windows
from routegrid.operators.ranking import top_routes
from routegrid.operators.windows import add_up_units, unit_route_counts, whole_units
from routegrid.schema import ROUTE_COLUMNS

COLUMNS = ["window_start", "window_end", *ROUTE_COLUMNS, "latest_dropoff", "ride_count", "backlog_rides", "route_rank", "previous_rank"]


def backfill_ranking(rides: DataFrame, backlog: DataFrame, ranked: DataFrame, n: int = TOP_N, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """``ranked``, the top ``n`` routes of all windows over ``rides``, restated with ``backlog``.

    ``rides`` and ``backlog`` are routed rides. Only windows that the backlog touches are
    counted and ranked anew; the others keep their rows. ``backlog_rides`` says how many
    rides come from the backlog, and ``previous_rank`` is the route's rank in ``ranked``.
    """
    known, late = (unit_route_counts(r, whole_units(windows)) for r in (rides, backlog))
    # One row for each window or unit: numbers that grow with the time covered, not with rides.
    touched = late.select("unit").distinct().select(F.window("unit", windows.size, windows.slide).alias("w")).select("w.*").distinct()
    unit = F.expr(f"INTERVAL {whole_units(windows).slide_minutes} MINUTES")
    held = touched.select(F.explode(F.sequence("start", F.col("end") - unit, unit)).alias("unit")).distinct()
    touched = touched.select(F.col("start").alias("window_start"))
    both = known.join(held, "unit", "left_semi").withColumn("backlog_rides", F.lit(0).cast("long"))
    both = both.unionByName(late.withColumn("backlog_rides", F.col("ride_count")))
    counts = add_up_units(both, ROUTE_COLUMNS, ["ride_count", "backlog_rides"], windows, best=n).join(touched, "window_start", "left_semi")
    previous = ranked.select("window_start", *ROUTE_COLUMNS, F.col("route_rank").alias("previous_rank"))
    restated = top_routes(counts, n).join(previous, ["window_start", *ROUTE_COLUMNS], "left")
    kept = ranked.join(touched, "window_start", "left_anti").withColumns(
        {"backlog_rides": F.lit(0).cast("long"), "previous_rank": F.col("route_rank")}
    )
    return restated.select(*COLUMNS).unionByName(kept.select(*COLUMNS))
