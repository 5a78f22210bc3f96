"""A rank over a whole table that never puts the table into one task.

``rank()`` over a window without partitions sorts everything in a single
task. Instead rows are range-partitioned on the sort key (equal keys always
land in the same range), ranked inside each range, and shifted by the number
of rows in all earlier ranges. The per-range counts are one row per range.

Range boundaries come from a sample of the input, and the input's row order
after a shuffle is not fixed, so two evaluations could draw different
boundaries. Each row's range is therefore tagged and checkpointed once, and
both the ranks and the counts read that one materialised copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routegrid.session import ensure_checkpoint_dir


def global_rank(
    df: DataFrame,
    order: list[Column],
    name: str = "rank",
    partitions: int | None = None,
    within: list[str] | None = None,
) -> DataFrame:
    """Adds ``name``: 1 + the number of rows strictly before each row in ``order``
    (among rows with the same ``within`` values, when given).

    Rows equal in every ``order`` key share a rank, and the next rank skips.
    With ``within``, rows are range-partitioned on the group and the order
    together, so one large group spreads over several ranges and each row's
    offset counts its group's rows in earlier ranges.
    """
    spark = df.sparkSession
    within = within or []
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    key = [F.col(c).asc() for c in within] + list(order)
    ranged = df.repartitionByRange(n, *key).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_range", *within).orderBy(*order)))
    sizes = ranged.groupBy("_range", *within).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*within).orderBy("_range") if within else Window.orderBy("_range")
    offsets = sizes.select(
        "_range",
        *within,
        F.coalesce(F.sum("_size").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    # Without groups there is one offset per range, a table bounded by the
    # partition count; with groups, one per range and group, left to the
    # adaptive planner.
    offsets = F.broadcast(offsets) if not within else offsets
    return (
        local.join(offsets, ["_range", *within])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_range", "_local", "_offset")
    )
