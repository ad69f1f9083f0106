SELECT user_id, total_clicks, session_start_time,
    make_timestamp((last_ts + 5000) * 1000) AS window_end_time,
    last_ts + 5000 <= (FROM watermark) AS is_closed
FROM stream_sessions
