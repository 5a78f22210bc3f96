"""Forecast of the next day's rides per pick-up cell and hour.

A cell's rides in an hour are expected to be its daily rides times the hour's share
of all rides. Days count less the older they are. Where a cell keeps
to hours of its own, its own counts pull the forecast towards them. How strongly they do
is learned too: from how much more the counts differ from the expected ones than chance
alone would make them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegrid.config import DEFAULT_GRID, Grid
from routegrid.operators.cells import COORDINATES, in_grid_rides
from routegrid.session import stored

#: Days learned from, and after how many days a day counts half.
HISTORY_DAYS, HALF_LIFE_DAYS = 28, 7.0
_CELL = ["pickup_row", "pickup_col"]


def hourly_pickups(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per pick-up cell, date and hour of the drop-off: in-grid rides."""
    rides = in_grid_rides(trips.select("dropoff_datetime", *COORDINATES), grid)
    hour = F.hour("dropoff_datetime").alias("hour_of_day")
    return rides.groupBy(*_CELL, F.to_date("dropoff_datetime").alias("day"), hour).agg(F.count("*").alias("rides"))


def expected_pickups(history: DataFrame, day: dt.date) -> DataFrame:
    """Per cell of ``history`` and hour of ``day``: the rides expected.

    ``history`` has the rows of :func:`hourly_pickups` on earlier dates. Cells without
    rides in the last ``HISTORY_DAYS`` are expected to have none.
    """
    age = F.datediff(F.lit(day), "day")
    weighted = history.where(age <= HISTORY_DAYS).withColumn("weight", F.pow(F.lit(0.5), (age - 1) / HALF_LIFE_DAYS))
    by_day = weighted.groupBy("day", "weight").agg(F.sum("rides").alias("rides"))
    days, of_all = by_day.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("rides"))).first()
    by_hour = weighted.groupBy("hour_of_day").agg(F.sum(F.col("weight") * F.col("rides")).alias("of_hour"))
    own = weighted.groupBy(*_CELL, "hour_of_day").agg(F.sum(F.col("weight") * F.col("rides")).alias("seen"))
    of_cell = own.groupBy(*_CELL).agg(F.sum("seen").alias("of_cell"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    due = F.col("of_cell") * F.col("of_hour") / F.lit(of_all)
    expected = stored(
        history.select(*_CELL)
        .distinct()
        .select("*", hours)
        .join(of_cell, _CELL, "left")
        .join(own, [*_CELL, "hour_of_day"], "left")
        .join(F.broadcast(by_hour), "hour_of_day", "left")  # 24 rows
        .select(*_CELL, "hour_of_day", F.coalesce("seen", F.lit(0.0)).alias("seen"), F.coalesce(due, F.lit(0.0)).alias("due")),
        "expected-pickups",
    )
    beyond_chance = F.sum(F.pow(F.col("seen") - F.col("due"), 2) - F.col("due")) / F.sum(F.pow("due", 2))
    spread = max(0.0, expected.where("due > 0").agg(beyond_chance).first()[0] or 0.0)
    # With a spread of 0 only what is due counts, with a large one only what was seen.
    pulled = F.col("due") * (1 + spread * F.col("seen")) / (1 + spread * F.col("due"))
    return expected.select(*_CELL, "hour_of_day", (pulled / F.lit(days)).alias("predicted"))


def pickup_forecast(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The last day's rides per hour and pick-up cell: expected from earlier days, and true.

    The last day is the latest one with rides whose day before has rides too; there are no
    rows without one. Cells are those with a ride on any earlier date.
    """
    counts = stored(hourly_pickups(trips, grid), "hourly-pickups")
    days = counts.select("day").distinct()
    last = days.join(days.select(F.date_add("day", 1).alias("day")), "day").agg(F.max("day")).first()[0]
    if last is None:
        schema = "hour timestamp, pickup_row int, pickup_col int, predicted double, actual long"
        return trips.sparkSession.createDataFrame([], schema)
    true = counts.where(F.col("day") == F.lit(last)).select(*_CELL, "hour_of_day", "rides")
    hour = F.lit(last).cast("timestamp") + F.make_dt_interval(hours=F.col("hour_of_day"))
    return (
        expected_pickups(counts.where(F.col("day") < F.lit(last)), last)
        .join(true, [*_CELL, "hour_of_day"], "left")
        .select(hour.alias("hour"), *_CELL, "predicted", F.coalesce("rides", F.lit(0)).cast("long").alias("actual"))
    )
