-- The update log without retried copies: the latest write per window and batch.
SELECT batch_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       timezone('UTC', updated_at) AS updated_at, top
FROM board_updates
QUALIFY row_number() OVER (PARTITION BY batch_id, window_start ORDER BY updated_at DESC) = 1
