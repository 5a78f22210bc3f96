"""Computing expensive columns once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """Keeps ``keep`` and adds ``columns`` as outputs of a one-row generator.

    The optimizer pushes filters below projections by copying the projected
    expressions into the filter, once per reference. Filters cannot be pushed
    below a generator, so later predicates read the computed values instead
    of recomputing regular expressions or guarded arithmetic each time.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))
