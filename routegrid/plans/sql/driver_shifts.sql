-- Shifts of every driver: runs of rides without a pause of six hours.
WITH rides AS (
  SELECT DISTINCT * EXCLUDE (source_file)
  FROM trips
  WHERE hack_license IS NOT NULL AND pickup_datetime <= dropoff_datetime
    AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS
), numbered AS (
  SELECT hack_license, epoch_us(pickup_datetime) AS a, epoch_us(dropoff_datetime) AS b,
         CASE WHEN isfinite(fare_amount) THEN CAST(fare_amount AS DOUBLE) ELSE 0 END
           + CASE WHEN isfinite(tip_amount) THEN CAST(tip_amount AS DOUBLE) ELSE 0 END AS income,
         row_number() OVER (PARTITION BY hack_license ORDER BY pickup_datetime, dropoff_datetime) AS n
  FROM rides
), reached AS (
  SELECT *, max(b) OVER (PARTITION BY hack_license ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM numbered
), runs AS (
  SELECT *, count(*) FILTER (WHERE a - before >= 21600000000) OVER (PARTITION BY hack_license ORDER BY n) AS shift
  FROM reached
)
SELECT hack_license, make_timestamp(min(a)) AS shift_start, make_timestamp(max(b)) AS shift_end, count(*) AS rides,
       CAST(sum(greatest(0, b - greatest(a, coalesce(before, a)))) AS DOUBLE) / 1e6 / 60 AS busy_minutes, sum(income) AS income
FROM runs GROUP BY hack_license, shift
