-- Per sliding window and route, counts over the rides the live job accepts.
WITH rides AS (
  SELECT source_file, medallion, timezone('UTC', pickup_datetime) AS pickup_datetime,
         timezone('UTC', dropoff_datetime) AS dropoff_datetime,
         pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
  FROM trips
  WHERE dropoff_datetime IS NOT NULL
    AND isfinite(pickup_latitude) AND isfinite(pickup_longitude)
    AND isfinite(dropoff_latitude) AND isfinite(dropoff_longitude)
), cells AS (
  SELECT source_file, medallion, pickup_datetime, dropoff_datetime,
         floor((pickup_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0) + 1 AS pickup_row,
         floor((pickup_longitude + 74.913585e0) / 0.005986e0 + 0.5e0) + 1 AS pickup_col,
         floor((dropoff_latitude - 41.474937e0) / -0.004491556e0 + 0.5e0) + 1 AS dropoff_row,
         floor((dropoff_longitude + 74.913585e0) / 0.005986e0 + 0.5e0) + 1 AS dropoff_col
  FROM rides
), in_grid AS (
  SELECT source_file, medallion, pickup_datetime, dropoff_datetime, CAST(pickup_row AS INT) AS pickup_row, CAST(pickup_col AS INT) AS pickup_col,
         CAST(dropoff_row AS INT) AS dropoff_row, CAST(dropoff_col AS INT) AS dropoff_col
  FROM cells
  WHERE pickup_row BETWEEN 1 AND 300 AND pickup_col BETWEEN 1 AND 300
    AND dropoff_row BETWEEN 1 AND 300 AND dropoff_col BETWEEN 1 AND 300
)
, files AS (
  SELECT source_file, CAST(row_number() OVER (ORDER BY source_file) - 1 AS BIGINT) AS batch_id, rows_read
  FROM (SELECT source_file, count(*) AS rows_read FROM trips GROUP BY source_file)
), per_file AS (
  SELECT f.*, g.in_grid, g.max_dropoff
  FROM files f LEFT JOIN (SELECT source_file, count(*) AS in_grid, max(dropoff_datetime) AS max_dropoff FROM in_grid GROUP BY 1) g
  USING (source_file)
), marks AS (
  SELECT *, coalesce(max(max_dropoff) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE,
                     TIMESTAMP '1970-01-01 00:00:00') AS watermark,
            max(max_dropoff) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 1 MINUTE AS through
  FROM per_file
), judged AS (
  SELECT m.batch_id, r.source_file, r.medallion, r.pickup_datetime, r.dropoff_datetime,
         r.pickup_row, r.pickup_col, r.dropoff_row, r.dropoff_col, m.watermark,
         r.dropoff_datetime > m.watermark AS accepted
  FROM in_grid r JOIN marks m USING (source_file)
)
SELECT date_trunc('minute', dropoff_datetime) - INTERVAL 1 MINUTE * k AS window_start,
       date_trunc('minute', dropoff_datetime) - INTERVAL 1 MINUTE * k + INTERVAL 30 MINUTE AS window_end,
       pickup_row, pickup_col, dropoff_row, dropoff_col,
       max(dropoff_datetime) AS latest_dropoff, count(*) AS ride_count
FROM judged, range(30) AS r(k)
WHERE accepted
GROUP BY ALL
