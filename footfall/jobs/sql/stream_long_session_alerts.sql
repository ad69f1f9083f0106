SELECT user_id, session_start_time,
    make_timestamp(list_sort(list(ts_ms))[20] * 1000) AS alert_time
FROM stream_sessions JOIN stream_events USING (user_id)
WHERE total_clicks >= 20 AND ts_ms BETWEEN first_ts AND last_ts
GROUP BY user_id, session_start_time
