"""What rides should cost, learned from earlier days, against what they did cost.

Meters charge by distance and by time, so a fare is a base plus a rate for each mile and
each minute. The three are fitted with the Huber loss, which lets single wrong fares weigh
little. Rides of one length in miles and minutes are counted before the fit, so the
fit's passes read a table of different lengths and fares, not all rides.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routegrid.functions.grid import finite
from routegrid.operators.timelines import timed_rides
from routegrid.session import stored

#: Days learned from, and the miles an hour above which a distance is taken for a fault.
HISTORY_DAYS, FASTEST_MPH = 28, 80
_COPIED = ["medallion", "hack_license", "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount"]


def _minutes() -> Column:
    return (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / 60e6


def expected_fare(history: DataFrame) -> Column:
    """The fare of a ride by its distance and duration, as the rides of ``history`` show it."""
    miles, minutes = F.col("trip_distance").cast("double"), _minutes()
    lengths = (
        history.where(miles <= minutes / 60 * FASTEST_MPH)
        .groupBy(F.round(miles, 1).alias("miles"), F.round(minutes).alias("minutes"), F.round("fare_amount", 1).cast("double").alias("fare"))
        .agg(F.count("*").cast("double").alias("rides"), F.avg(miles).alias("x"), F.avg(minutes).alias("y"))
    )
    lengths = stored(lengths, "ride-lengths")
    if lengths.isEmpty():  # only impossible speeds: the usual fare is all there is to learn
        return F.lit(float(history.agg(F.percentile_approx("fare_amount", 0.5)).first()[0]))
    rows = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(lengths)
    model = LinearRegression(labelCol="fare", weightCol="rides", loss="huber", epsilon=1.35, maxIter=100).fit(rows)
    by_mile, by_minute = (float(c) for c in model.coefficients)
    return F.lit(float(model.intercept)) + miles * by_mile + minutes * by_minute


def fare_audit(trips: DataFrame) -> DataFrame:
    """Every ride of the last day with the fare expected from earlier days, and the excess.

    The last day is the latest one with rides whose day before has rides too; there are no
    rows without one. Rides need a duration, a distance and a fare.
    """
    known = finite(F.col("trip_distance")) & (F.col("trip_distance") >= 0) & finite(F.col("fare_amount")) & (F.col("fare_amount") > 0)
    rides = timed_rides(trips).where(known & (F.col("pickup_datetime") < F.col("dropoff_datetime"))).select(*_COPIED)
    day = F.to_date("dropoff_datetime")
    days = stored(rides.select(day.alias("day")).distinct(), "ride-days")
    last = days.join(days.select(F.date_add("day", 1).alias("day")), "day").agg(F.max("day")).first()[0]
    if last is None:
        return rides.where(F.lit(False)).select("*", F.lit(0.0).alias("expected_fare"), F.lit(0.0).alias("excess"))
    expected = expected_fare(rides.where((day < F.lit(last)) & (day >= F.date_sub(F.lit(last), HISTORY_DAYS))))
    audited = rides.where(day == F.lit(last)).withColumn("expected_fare", expected)
    return audited.withColumn("excess", F.col("fare_amount").cast("double") - F.col("expected_fare"))
