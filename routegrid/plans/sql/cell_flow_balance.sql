-- Rides leaving and arriving per cell and sliding 30-minute window.
WITH rides AS (
  SELECT medallion, timezone('UTC', pickup_datetime) AS pickup_datetime,
         timezone('UTC', dropoff_datetime) AS dropoff_datetime,
         pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
  FROM trips
  WHERE dropoff_datetime IS NOT NULL
    AND isfinite(pickup_latitude) AND isfinite(pickup_longitude)
    AND isfinite(dropoff_latitude) AND isfinite(dropoff_longitude)
), cells AS (
  SELECT medallion, pickup_datetime, dropoff_datetime,
         floor((pickup_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0) + 1 AS pickup_row,
         floor((pickup_longitude + 74.913585e0) / 0.005986e0 + 0.5e0) + 1 AS pickup_col,
         floor((dropoff_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0) + 1 AS dropoff_row,
         floor((dropoff_longitude + 74.913585e0) / 0.005986e0 + 0.5e0) + 1 AS dropoff_col
  FROM rides
), in_grid AS (
  SELECT medallion, pickup_datetime, dropoff_datetime, CAST(pickup_row AS INT) AS pickup_row, CAST(pickup_col AS INT) AS pickup_col,
         CAST(dropoff_row AS INT) AS dropoff_row, CAST(dropoff_col AS INT) AS dropoff_col
  FROM cells
  WHERE pickup_row BETWEEN 1 AND 300 AND pickup_col BETWEEN 1 AND 300
    AND dropoff_row BETWEEN 1 AND 300 AND dropoff_col BETWEEN 1 AND 300
), ends AS (
  SELECT dropoff_datetime, pickup_row AS cell_row, pickup_col AS cell_col, 1 AS leaving, 0 AS arriving FROM in_grid
  UNION ALL
  SELECT dropoff_datetime, dropoff_row, dropoff_col, 0, 1 FROM in_grid
), windowed AS (
  SELECT date_trunc('minute', dropoff_datetime) - to_minutes(CAST(k AS INT)) AS window_start, cell_row, cell_col, leaving, arriving
  FROM ends, range(30) r(k)
)
SELECT window_start, window_start + INTERVAL 30 MINUTES AS window_end, cell_row, cell_col,
       CAST(sum(leaving) AS BIGINT) AS leaving, CAST(sum(arriving) AS BIGINT) AS arriving,
       CAST(sum(leaving) - sum(arriving) AS BIGINT) AS balance
FROM windowed GROUP BY ALL
