SELECT make_timestamp(minute_ms * 1000) AS minute_start, count(*) AS sessions,
    sum(total_clicks)::BIGINT AS total_clicks,
    count(*) FILTER (total_clicks = 1) AS single_click_sessions
FROM (SELECT *, (last_ts + 4999) // 60000 * 60000 AS minute_ms FROM stream_sessions)
WHERE minute_ms + 60000 <= (FROM watermark) GROUP BY minute_ms
