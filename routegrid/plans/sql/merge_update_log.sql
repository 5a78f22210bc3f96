-- Every update-log row, in window, batch and write-time order.
SELECT batch_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       timezone('UTC', updated_at) AS updated_at, top
FROM board_updates
ORDER BY window_start, batch_id, updated_at
