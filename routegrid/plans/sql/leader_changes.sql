-- Updates where the leading route of a window differs from its previous update.
WITH updates AS (
  SELECT timezone('UTC', window_start) AS window_start, batch_id, top[1] AS lead
  FROM board_updates
  QUALIFY row_number() OVER (PARTITION BY batch_id, window_start ORDER BY updated_at DESC) = 1
), seq AS (
  SELECT *, lag([lead.pickup_row, lead.pickup_col, lead.dropoff_row, lead.dropoff_col])
              OVER (PARTITION BY window_start ORDER BY batch_id) AS prev
  FROM updates
)
SELECT window_start, batch_id, lead.pickup_row, lead.pickup_col, lead.dropoff_row, lead.dropoff_col, lead.ride_count
FROM seq
WHERE prev IS NULL OR prev <> [lead.pickup_row, lead.pickup_col, lead.dropoff_row, lead.dropoff_col]
