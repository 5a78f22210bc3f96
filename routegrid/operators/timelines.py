"""Rides of one taxi, driver or route along time: overlaps, working shifts, shared rides.

One key may have very many rides. They are therefore cut at whole hours or counted in
short bins first, so that what is ordered per key grows with the time span, not with
its rides. Runs of rides are Spark's session windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routegrid.config import DEFAULT_GRID, Grid
from routegrid.functions.grid import finite
from routegrid.operators.cells import COORDINATES, in_grid_rides
from routegrid.schema import RIDE_COLUMNS, ROUTE_COLUMNS

#: Longer rides are taken for clock faults.
LONGEST_RIDE_HOURS = 24
#: A pause of so many hours ends a shift.
PAUSE_HOURS = 6
#: Passengers who leave at most so many minutes apart can share a taxi.
SHARING_MINUTES = 5


def _seconds(begin: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(begin)) / F.lit(1e6)


def _run(first: str, last: str, gap: Column) -> Column:
    """The session of rows that lie at most ``gap`` seconds after an earlier row's ``last``."""
    length = (_seconds(F.col(first), F.col(last)) + gap).cast("decimal(18,6)")
    return F.session_window(first, F.make_interval(secs=length))


def timed_rides(trips: DataFrame) -> DataFrame:
    """Rides that end no earlier than they begin, and within ``LONGEST_RIDE_HOURS``."""
    latest = F.col("pickup_datetime") + F.expr(f"INTERVAL {LONGEST_RIDE_HOURS} HOURS")
    return trips.where((F.col("pickup_datetime") <= F.col("dropoff_datetime")) & (F.col("dropoff_datetime") <= latest))


def under_way(rides: DataFrame, key: str) -> DataFrame:
    """Per key and stretch of time without a change: how many rides are under way.

    Returns ``key``, hour, begin, end, at_once and started, the rides that begin with the
    stretch. Stretches end at whole hours; those without a ride are left out, and so
    are rides without length.
    """
    begin, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    hour = F.expr("INTERVAL 1 HOUR")
    hours = F.sequence(F.date_trunc("hour", begin), F.date_trunc("hour", end - F.expr("INTERVAL 1 MICROSECOND")), hour)
    # Moved once, before a piece becomes two changes: all that follows is within a key's hour.
    # A filter would be pushed below the caller's shuffle of rides, which could then not be shared.
    pieces = rides.select(key, begin, end, F.explode(F.when(begin < end, hours)).alias("hour")).repartition(key, "hour")
    changes = F.inline(
        F.array(
            F.struct(F.greatest(begin, "hour").alias("begin"), F.lit(1).alias("change"), (begin >= F.col("hour")).cast("int").alias("started")),
            F.struct(F.least(end, F.col("hour") + hour).alias("begin"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
        )
    )
    moments = pieces.select(key, "hour", changes).groupBy(key, "hour", "begin").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    in_order = Window.partitionBy(key, "hour").orderBy("begin")
    return moments.select(
        key, "hour", "begin", F.lead("begin").over(in_order).alias("end"), F.sum("change").over(in_order).alias("at_once"), "started"
    ).where("at_once > 0")


def medallion_conflicts(trips: DataFrame) -> DataFrame:
    """Medallions with several rides under way at once, a sign of cloned plates.

    Per medallion: its rides (copies counted once), the most at one moment, the first such
    moment, and the minutes with two or more under way.
    """
    rides = timed_rides(trips).where("medallion is not null").select("medallion", "pickup_datetime", "dropoff_datetime").distinct()
    shared = F.when(F.col("at_once") > 1, _seconds(F.col("begin"), F.col("end")))
    most = F.max(F.struct("at_once", (-F.unix_micros("begin")).alias("before")))
    found = under_way(rides, "medallion").groupBy("medallion").agg(
        F.sum("started").alias("rides"), most.alias("most"), (F.sum(shared) / 60).alias("conflict_minutes")
    )
    return found.where("most.at_once > 1").select(
        "medallion",
        "rides",
        F.col("most.at_once").alias("most_at_once"),
        F.timestamp_micros(-F.col("most.before")).alias("first_at"),
        "conflict_minutes",
    )


def driver_shifts(trips: DataFrame) -> DataFrame:
    """Every driver's working shifts: begin, end, rides, minutes with a passenger and income.

    A pause of ``PAUSE_HOURS`` between a drop-off and the next pick-up ends a shift. Copies of
    a ride count once, overlapping rides share their minutes, and unknown amounts are 0.
    """
    hour = F.date_trunc("hour", "pickup_datetime").alias("pickup_hour")
    rides = timed_rides(trips).where("hack_license is not null").select(*RIDE_COLUMNS, hour)
    # Copies meet in the task that also sums up their driver's hour.
    rides = rides.repartition("hack_license", "pickup_hour").distinct()
    amounts = [F.when(finite(F.col(c)), F.col(c).cast("double")).otherwise(0.0) for c in ("fare_amount", "tip_amount")]
    # No hour can hold rides of two shifts, so both sides are summed by hour first.
    work = rides.groupBy("hack_license", "pickup_hour").agg(
        F.min("pickup_datetime").alias("first"),
        F.max("dropoff_datetime").alias("last"),
        F.count("*").alias("rides"),
        F.sum(amounts[0] + amounts[1]).alias("income"),
    )
    busy = under_way(rides, "hack_license").groupBy("hack_license", "hour").agg(
        F.min("begin").alias("first"), F.max("end").alias("last"), F.sum(_seconds(F.col("begin"), F.col("end"))).alias("busy")
    )
    shift = _run("first", "last", F.lit(PAUSE_HOURS * 3600 - 1e-6))
    return (
        work.unionByName(busy, allowMissingColumns=True)
        .groupBy("hack_license", shift)
        .agg(
            F.min("first").alias("shift_start"),
            F.max("last").alias("shift_end"),
            F.sum("rides").alias("rides"),
            (F.coalesce(F.sum("busy"), F.lit(0.0)) / 60).alias("busy_minutes"),
            F.sum("income").alias("income"),
        )
        .drop("session_window")
    )


def shareable_rides(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per route: its rides, and how many pairs of them could have shared a taxi.

    Two rides can share when they begin at most ``SHARING_MINUTES`` apart. In a run of rides
    with no longer gap, neighbours pair up, which leaves at most one ride alone; rides of
    different runs never pair. So the pairs are as many as possible.
    """
    rides = in_grid_rides(trips.select("medallion", "pickup_datetime", "dropoff_datetime", *COORDINATES), grid)
    rides = rides.where("medallion is not null and pickup_datetime is not null").select("medallion", "pickup_datetime", *ROUTE_COLUMNS).distinct()
    # Rides of one bin are always in one run.
    width = SHARING_MINUTES * 60_000_000
    bins = rides.groupBy(*ROUTE_COLUMNS, F.floor(F.unix_micros("pickup_datetime") / width).alias("bin")).agg(
        F.min("pickup_datetime").alias("first"), F.max("pickup_datetime").alias("last"), F.count("*").alias("rides")
    )
    runs = bins.groupBy(*ROUTE_COLUMNS, _run("first", "last", F.lit(SHARING_MINUTES * 60))).agg(F.sum("rides").alias("rides"))
    pairs = F.sum(F.floor(F.col("rides") / 2)).alias("pairs")
    return runs.groupBy(*ROUTE_COLUMNS).agg(F.sum("rides").alias("rides"), pairs).where("pairs > 0")
