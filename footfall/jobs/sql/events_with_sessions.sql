SELECT user_id, dense_rank() OVER (PARTITION BY user_id ORDER BY first_ts) AS session_number,
    click_number, ts_ms, url, user_id || '|' || first_ts AS group_key, dwell_ms
FROM clicks
