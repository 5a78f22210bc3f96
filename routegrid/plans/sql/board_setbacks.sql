-- Routes whose count in a window is below that of an earlier batch.
WITH updates AS (
  SELECT batch_id, window_start, arg_max(top, updated_at) AS top FROM board_updates GROUP BY ALL
), slots AS (
  SELECT batch_id, window_start, unnest(top, recursive := true) FROM updates
), counts AS (
  SELECT window_start, batch_id, pickup_row, pickup_col, dropoff_row, dropoff_col, max(ride_count) AS ride_count
  FROM slots WHERE NOT (pickup_row = -1 AND pickup_col = -1 AND dropoff_row = -1 AND dropoff_col = -1 AND ride_count = -1)
  GROUP BY ALL
)
SELECT a.window_start, a.batch_id, a.pickup_row, a.pickup_col, a.dropoff_row, a.dropoff_col, a.ride_count,
       max(b.ride_count) AS highest_before
FROM counts a
JOIN counts b ON b.window_start = a.window_start AND b.pickup_row = a.pickup_row AND b.pickup_col = a.pickup_col
 AND b.dropoff_row = a.dropoff_row AND b.dropoff_col = a.dropoff_col AND b.batch_id < a.batch_id
GROUP BY ALL HAVING a.ride_count < max(b.ride_count)
