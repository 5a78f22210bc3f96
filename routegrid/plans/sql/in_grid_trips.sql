-- Ride records with a drop-off time, four finite coordinates and both ends inside the grid.
WITH cells AS (
  SELECT medallion, timezone('UTC', pickup_datetime) AS pickup_datetime, timezone('UTC', dropoff_datetime) AS dropoff_datetime,
         source_file, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
         CASE WHEN isfinite(pickup_latitude) AND abs(((pickup_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0)) < 1e15 AND floor(((pickup_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0)) + 1 BETWEEN -2147483648 AND 2147483647 THEN CAST(floor(((pickup_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0)) + 1 AS INT) END AS pickup_row,
         CASE WHEN isfinite(pickup_longitude) AND abs(((pickup_longitude - -74.913585e0) / 0.005986e0 + 0.5e0)) < 1e15 AND floor(((pickup_longitude - -74.913585e0) / 0.005986e0 + 0.5e0)) + 1 BETWEEN -2147483648 AND 2147483647 THEN CAST(floor(((pickup_longitude - -74.913585e0) / 0.005986e0 + 0.5e0)) + 1 AS INT) END AS pickup_col,
         CASE WHEN isfinite(dropoff_latitude) AND abs(((dropoff_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0)) < 1e15 AND floor(((dropoff_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0)) + 1 BETWEEN -2147483648 AND 2147483647 THEN CAST(floor(((dropoff_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0)) + 1 AS INT) END AS dropoff_row,
         CASE WHEN isfinite(dropoff_longitude) AND abs(((dropoff_longitude - -74.913585e0) / 0.005986e0 + 0.5e0)) < 1e15 AND floor(((dropoff_longitude - -74.913585e0) / 0.005986e0 + 0.5e0)) + 1 BETWEEN -2147483648 AND 2147483647 THEN CAST(floor(((dropoff_longitude - -74.913585e0) / 0.005986e0 + 0.5e0)) + 1 AS INT) END AS dropoff_col
  FROM trips
)
SELECT medallion, pickup_datetime, dropoff_datetime, source_file, pickup_row, pickup_col, dropoff_row, dropoff_col
FROM cells
WHERE dropoff_datetime IS NOT NULL
    AND isfinite(pickup_latitude) AND isfinite(pickup_longitude) AND isfinite(dropoff_latitude) AND isfinite(dropoff_longitude)
    AND pickup_row BETWEEN 1 AND 300 AND pickup_col BETWEEN 1 AND 300 AND dropoff_row BETWEEN 1 AND 300 AND dropoff_col BETWEEN 1 AND 300
