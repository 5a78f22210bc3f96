-- Empty moves of taxis between cells: from a drop-off to the same taxi's next pick-up.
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
)
, pickups AS (
  SELECT DISTINCT medallion, timezone('UTC', pickup_datetime) AS next_pickup
  FROM trips WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL
), ends AS (
  SELECT DISTINCT medallion, dropoff_datetime, dropoff_row, dropoff_col
  FROM in_grid WHERE medallion IS NOT NULL AND dropoff_datetime >= pickup_datetime
), nexts AS (
  SELECT e.medallion, dropoff_datetime, dropoff_row, dropoff_col, next_pickup
  FROM ends e ASOF JOIN pickups p ON e.medallion = p.medallion AND e.dropoff_datetime < p.next_pickup
), starts AS (
  SELECT medallion, pickup_datetime AS next_pickup, min(pickup_row * 1000 + pickup_col) AS cell FROM in_grid GROUP BY ALL
), moves AS (
  SELECT dropoff_row AS from_row, dropoff_col AS from_col, CAST(cell // 1000 AS INT) AS to_row, CAST(cell % 1000 AS INT) AS to_col,
         list_sort(list(epoch_us(next_pickup) - epoch_us(dropoff_datetime))) AS waits
  FROM nexts JOIN starts USING (medallion, next_pickup)
  GROUP BY ALL
)
SELECT from_row, from_col, to_row, to_col, len(waits) AS moves,
       (waits[(len(waits) + 1) // 2] + waits[len(waits) // 2 + 1]) / 2 / 60e6 AS median_wait
FROM moves
