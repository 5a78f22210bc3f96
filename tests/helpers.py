"""Builders of small ride tables and result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from routegrid.schema import DELIVERED_RIDE_SCHEMA, RIDE_COLUMNS

# Cell centres used by the scenarios: cell (1,1), (1,300) and (300,1).
LON_COL1, LON_COL300 = -74.913585, -73.1238
LAT_ROW1, LAT_ROW300 = 41.474937, 40.132
ROUTE_A = (LAT_ROW1, LON_COL1, LAT_ROW1, LON_COL300)
ROUTE_B = (LAT_ROW1, LON_COL1, LAT_ROW300, LON_COL1)


def ride(dropoff, route, source_file="f0", medallion="M"):
    """A delivered ride record with the given drop-off time and route
    (pickup lat, pickup lon, dropoff lat, dropoff lon); other fields fixed."""
    plat, plon, dlat, dlon = route
    values = {c: None for c in RIDE_COLUMNS}
    values.update(
        medallion=medallion,
        hack_license="H",
        pickup_datetime=None if dropoff is None else dropoff - dt.timedelta(minutes=5),
        dropoff_datetime=dropoff,
        trip_time_in_secs=300,
        trip_distance=1.0,
        pickup_longitude=plon,
        pickup_latitude=plat,
        dropoff_longitude=dlon,
        dropoff_latitude=dlat,
        payment_type="CRD",
        source_file=source_file,
    )
    return tuple(values[c] for c in DELIVERED_RIDE_SCHEMA.fieldNames())


def rides_df(spark, rows):
    return spark.createDataFrame(rows, DELIVERED_RIDE_SCHEMA)


def at(hhmmss: str, day: int = 1) -> dt.datetime:
    """A time on 2013-01-<day>; times before 01:00 on day 1 may be given as 23:xx of the day before."""
    h, m, *s = (int(x) for x in hhmmss.split(":"))
    sec = s[0] if s else 0
    if h == 23:
        return dt.datetime(2012, 12, 31, h, m, sec)
    return dt.datetime(2013, 1, day, h, m, sec)


def to_utc_naive(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
    return df


def plain(v):
    """Nested values as comparable tuples; instants as naive UTC text."""
    import numpy as np
    from pyspark.sql import Row

    if isinstance(v, Row):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(plain(x) for x in v)
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, float) and v != v:
        return "NaN"
    return v


def cell(v):
    """One result value in a comparable form; NaN and missing kept apart."""
    import numpy as np
    from pyspark.sql import Row

    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return "NaN"
    if not isinstance(v, (list, tuple, dict, np.ndarray, Row, str)) and pd.isna(v):
        return None
    return plain(v)


def canonical(df: pd.DataFrame, columns=None, keep_order=False) -> list[tuple]:
    df = to_utc_naive(df)
    if columns is not None:
        df = df[list(columns)]
    rows = [tuple(cell(v) for v in r) for r in df.itertuples(index=False)]
    return rows if keep_order else sorted(rows, key=repr)


def canonical_rows(rows, keep_order=False) -> list[tuple]:
    """Rows (Spark ``Row`` or DuckDB tuples) as sorted tuples of plain values."""
    out = [tuple(cell(v) for v in r) for r in rows]
    return out if keep_order else sorted(out, key=repr)
