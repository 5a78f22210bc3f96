-- Medallions with two or more rides under way at one moment.
WITH rides AS (
  SELECT DISTINCT medallion, pickup_datetime AS begin_at, dropoff_datetime AS end_at
  FROM trips
  WHERE medallion IS NOT NULL AND pickup_datetime < dropoff_datetime
    AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS
), moments AS (
  SELECT medallion, moment, sum(change) AS change
  FROM (SELECT medallion, begin_at AS moment, 1 AS change FROM rides UNION ALL SELECT medallion, end_at, -1 FROM rides)
  GROUP BY ALL
), levels AS (
  SELECT medallion, moment, sum(change) OVER w AS at_once, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS lasts
  FROM moments WINDOW w AS (PARTITION BY medallion ORDER BY moment)
), tops AS (
  SELECT medallion, CAST(max(at_once) AS BIGINT) AS most_at_once, sum(lasts) FILTER (WHERE at_once > 1) / 1e6 / 60 AS conflict_minutes
  FROM levels GROUP BY medallion
)
SELECT medallion, (SELECT count(*) FROM rides r WHERE r.medallion = t.medallion) AS rides, most_at_once,
       (SELECT min(moment) FROM levels l WHERE l.medallion = t.medallion AND l.at_once = t.most_at_once) AS first_at, conflict_minutes
FROM tops t WHERE most_at_once > 1
