-- Every update-log row as a text line: window, update time, then each slot followed by a tab.
WITH b AS (
  SELECT batch_id, timezone('UTC', window_start) AS ws, timezone('UTC', window_end) AS we,
         timezone('UTC', updated_at) AS ua, top
  FROM board_updates
)
SELECT batch_id, ws AS window_start,
       '(' || (strftime(ws, '%Y-%m-%d %H:%M:%S') || '.' || coalesce(nullif(rtrim(lpad(CAST(microsecond(ws) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')) || ',' || (strftime(we, '%Y-%m-%d %H:%M:%S') || '.' || coalesce(nullif(rtrim(lpad(CAST(microsecond(we) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')) || ')-' || (strftime(ua, '%Y-%m-%d %H:%M:%S') || '.' || coalesce(nullif(rtrim(lpad(CAST(microsecond(ua) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')) || ' : ' || chr(9) ||
       array_to_string(list_transform(top, lambda s: '[((' || s.pickup_row || ',' || s.pickup_col || '),(' || s.dropoff_row || ',' || s.dropoff_col || ')) : ' || s.ride_count || ',' || (strftime(timezone('UTC', s.latest_dropoff), '%Y-%m-%d %H:%M:%S') || '.' || coalesce(nullif(rtrim(lpad(CAST(microsecond(timezone('UTC', s.latest_dropoff)) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')) || ']' || chr(9)), '') AS line
FROM b
