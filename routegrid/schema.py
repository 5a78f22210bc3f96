"""Fixed schemas of ride records and leaderboards.

Ride files are bound to these columns by position; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 ride fields, in file order.
RIDE_FIELDS: list[tuple[str, T.DataType]] = [
    ("medallion", T.StringType()),
    ("hack_license", T.StringType()),
    ("pickup_datetime", T.TimestampType()),
    ("dropoff_datetime", T.TimestampType()),
    ("trip_time_in_secs", T.IntegerType()),
    ("trip_distance", T.FloatType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.StringType()),
    ("fare_amount", T.FloatType()),
    ("surcharge", T.FloatType()),
    ("mta_tax", T.FloatType()),
    ("tip_amount", T.FloatType()),
    ("tolls_amount", T.FloatType()),
    ("total_amount", T.FloatType()),
]

RIDE_COLUMNS = [name for name, _ in RIDE_FIELDS]

RIDE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RIDE_FIELDS])

# Ride records as delivered: the 17 fields plus the delivery file they came in.
DELIVERED_RIDE_SCHEMA = T.StructType(
    RIDE_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)]
)

ROUTE_COLUMNS = ["pickup_row", "pickup_col", "dropoff_row", "dropoff_col"]

# One leaderboard slot: a route and its score.
SLOT_TYPE = T.StructType(
    [
        T.StructField("pickup_row", T.IntegerType(), True),
        T.StructField("pickup_col", T.IntegerType(), True),
        T.StructField("dropoff_row", T.IntegerType(), True),
        T.StructField("dropoff_col", T.IntegerType(), True),
        T.StructField("ride_count", T.LongType(), True),
        T.StructField("latest_dropoff", T.TimestampType(), True),
    ]
)
TOP_TYPE = T.ArrayType(SLOT_TYPE, True)

# One row of the leaderboard update log.
UPDATE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
        T.StructField("top", TOP_TYPE, True),
    ]
)

# Raw lines of delivered CSV files.
TRIP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
