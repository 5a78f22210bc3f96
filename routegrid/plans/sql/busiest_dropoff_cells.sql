-- Top 10 dropoff cells with ties per sliding window.
WITH rides AS (
  SELECT timezone('UTC', dropoff_datetime) AS dropoff_datetime,
         pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
  FROM trips
  WHERE dropoff_datetime IS NOT NULL
    AND isfinite(pickup_latitude) AND isfinite(pickup_longitude)
    AND isfinite(dropoff_latitude) AND isfinite(dropoff_longitude)
), cells AS (
  SELECT dropoff_datetime,
         floor((pickup_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0) + 1 AS pickup_row,
         floor((pickup_longitude + 74.913585e0) / 0.005986e0 + 0.5e0) + 1 AS pickup_col,
         floor((dropoff_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0) + 1 AS dropoff_row,
         floor((dropoff_longitude + 74.913585e0) / 0.005986e0 + 0.5e0) + 1 AS dropoff_col
  FROM rides
), in_grid AS (
  SELECT dropoff_datetime, CAST(pickup_row AS INT) AS pickup_row, CAST(pickup_col AS INT) AS pickup_col,
         CAST(dropoff_row AS INT) AS dropoff_row, CAST(dropoff_col AS INT) AS dropoff_col
  FROM cells
  WHERE pickup_row BETWEEN 1 AND 300 AND pickup_col BETWEEN 1 AND 300
    AND dropoff_row BETWEEN 1 AND 300 AND dropoff_col BETWEEN 1 AND 300
)
, counts AS (
  SELECT date_trunc('minute', dropoff_datetime) - INTERVAL 1 MINUTE * k AS window_start,
         date_trunc('minute', dropoff_datetime) - INTERVAL 1 MINUTE * k + INTERVAL 30 MINUTE AS window_end,
         dropoff_row, dropoff_col, max(dropoff_datetime) AS latest_dropoff, count(*) AS ride_count
  FROM in_grid, range(30) AS r(k) GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY window_start ORDER BY ride_count DESC, latest_dropoff DESC) AS INT) AS cell_rank
FROM counts
QUALIFY cell_rank <= 10
