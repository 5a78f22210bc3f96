-- Filled slots of the newest leaderboard of each window, one row each.
WITH latest AS (
  SELECT * FROM board_updates
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY batch_id DESC, updated_at DESC) = 1
), slots AS (
  SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, batch_id,
         CAST(generate_subscripts(top, 1) AS INT) AS slot, unnest(top) AS s
  FROM latest
)
SELECT window_start, window_end, batch_id, slot, s.pickup_row, s.pickup_col, s.dropoff_row, s.dropoff_col,
       s.ride_count, timezone('UTC', s.latest_dropoff) AS latest_dropoff
FROM slots
WHERE NOT (s.ride_count = -1 AND s.pickup_row = -1 AND s.pickup_col = -1 AND s.dropoff_row = -1 AND s.dropoff_col = -1)
