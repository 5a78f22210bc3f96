-- The newest leaderboard of each window: greatest batch, then latest write.
SELECT batch_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       timezone('UTC', updated_at) AS updated_at, top
FROM board_updates
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY batch_id DESC, updated_at DESC) = 1
