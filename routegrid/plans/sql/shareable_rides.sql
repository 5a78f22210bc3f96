-- Pairs of rides per route that begin at most five minutes apart, each ride in one pair at most.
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
), starts AS (
  SELECT DISTINCT medallion, pickup_datetime, pickup_row, pickup_col, dropoff_row, dropoff_col
  FROM in_grid WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL
), gaps AS (
  SELECT *, pickup_datetime - lag(pickup_datetime) OVER (
           PARTITION BY pickup_row, pickup_col, dropoff_row, dropoff_col ORDER BY pickup_datetime, medallion) AS gap
  FROM starts
), runs AS (
  SELECT *, count(*) FILTER (WHERE gap > INTERVAL 5 MINUTES) OVER (
           PARTITION BY pickup_row, pickup_col, dropoff_row, dropoff_col ORDER BY pickup_datetime, medallion) AS run
  FROM gaps
), sizes AS (
  SELECT pickup_row, pickup_col, dropoff_row, dropoff_col, run, count(*) AS n FROM runs GROUP BY ALL
)
SELECT pickup_row, pickup_col, dropoff_row, dropoff_col, CAST(sum(n) AS BIGINT) AS rides, CAST(sum(n // 2) AS BIGINT) AS pairs
FROM sizes GROUP BY ALL HAVING sum(n // 2) > 0
