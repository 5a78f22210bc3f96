"""Places for taxi stands that leave passengers a short walk.

Equal pick-up points are counted once for all. For the search, all points of a small square
count as one at their mean place, so its steps cost what the city's area does, not its
rides. k-means gives the first places. It keeps squared walks short, so a few steps then move
every stand towards the point with the least total walk of its own passengers. The walks
that are returned are those from the exact points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegrid.config import DEFAULT_GRID, Grid
from routegrid.operators.cells import COORDINATES, in_grid_rides
from routegrid.session import stored

STANDS = 50
CELL_METRES = 500.0
#: Points of a square with sides of so many metres are searched as one.
SQUARE_METRES = 20.0
STEPS = 10
SEED = 11
_SCHEMA = "stand_id int, latitude double, longitude double"


def pickup_points(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every exact pick-up point of in-grid rides: latitude, longitude, metres x and y, rides."""
    rides = in_grid_rides(trips.select("dropoff_datetime", *COORDINATES), grid)
    x = (F.col("longitude") - grid.origin_lon) / grid.lon_step * CELL_METRES
    y = (F.col("latitude") - grid.origin_lat) / abs(grid.lat_step) * CELL_METRES
    points = rides.groupBy(F.col("pickup_latitude").alias("latitude"), F.col("pickup_longitude").alias("longitude"))
    return points.agg(F.count("*").alias("rides")).select("latitude", "longitude", x.alias("x"), y.alias("y"), "rides")


def squares(points: DataFrame) -> DataFrame:
    """All points of each square as one: the mean place of their rides, and the rides."""
    side = [F.floor(F.col(c) / SQUARE_METRES).alias(f"{c}_side") for c in ("x", "y")]
    mean = [(F.sum(F.col(c) * F.col("rides")) / F.sum("rides")).alias(c) for c in ("x", "y")]
    return points.groupBy(*side).agg(*mean, F.sum("rides").alias("rides")).select("x", "y", "rides")


def _nearest(points: DataFrame, stands: list[tuple[float, float]]) -> DataFrame:
    """x, y and rides of the points, with the walk to the nearest stand and its number from 1;
    the smaller one of equals."""
    places = np.array(stands)

    def walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(i).to_numpy()[:, None] for i in (0, 1))
            each = np.hypot(x - places[:, 0], y - places[:, 1])
            found = [pa.array(each.min(axis=1)), pa.array((each.argmin(axis=1) + 1).astype("int32"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], ["x", "y", "rides", "walk", "stand_id"])

    return points.select("x", "y", "rides").mapInArrow(walks, "x double, y double, rides long, walk double, stand_id int")


def _moved(points: DataFrame, stands: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Each stand at the mean of its points, which count less the further they are."""
    pull = F.col("rides") / F.greatest(F.col("walk"), F.lit(1.0))
    sums = _nearest(points, stands).groupBy("stand_id").agg(*[F.sum(pull * v) for v in (F.col("x"), F.col("y"), F.lit(1.0))])
    found = {i: (x / n, y / n) for i, x, y, n in sums.collect()}  # one row for each stand
    return [found.get(i, stand) for i, stand in enumerate(stands, 1)]


def taxi_stands(trips: DataFrame, n: int = STANDS, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``n`` stands with their place, the rides nearest to each and their mean walk in metres.

    With no more than ``n`` different pick-up points, each is a stand.
    """
    points = stored(pickup_points(trips, grid), "pickup-points")
    few = points.orderBy("latitude", "longitude").limit(n + 1).collect()
    if len(few) <= n:
        places = [(r.latitude, r.longitude) for r in few]
        stands = [(r.x, r.y) for r in few]
    else:
        near = stored(squares(points), "pickup-squares")
        rows = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(near)
        model = KMeans(k=n, seed=SEED, weightCol="rides", maxIter=30).fit(rows)
        stands = [(float(x), float(y)) for x, y in model.clusterCenters()]
        for _ in range(STEPS):
            stands = _moved(near, stands)
        scale = abs(grid.lat_step) / CELL_METRES, grid.lon_step / CELL_METRES
        places = [(grid.origin_lat + y * scale[0], grid.origin_lon + x * scale[1]) for x, y in stands]
    placed = trips.sparkSession.createDataFrame([(i, *p) for i, p in enumerate(places, 1)], _SCHEMA)
    if not stands:
        return placed.select("*", F.lit(0).cast("long").alias("rides"), F.lit(None).cast("double").alias("mean_walk"))
    walks = _nearest(points, stands).groupBy("stand_id").agg(
        F.sum("rides").alias("rides"), (F.sum(F.col("walk") * F.col("rides")) / F.sum("rides")).alias("mean_walk")
    )
    return placed.join(walks, "stand_id", "left").select(
        "stand_id", "latitude", "longitude", F.coalesce("rides", F.lit(0)).cast("long").alias("rides"), "mean_walk"
    )
