SELECT user_id, count(*) AS sessions, sum(total_clicks)::BIGINT AS total_clicks,
    sum(last_ts - first_ts)::BIGINT AS total_duration_ms,
    max(last_ts - first_ts) AS longest_duration_ms
FROM closed_sessions GROUP BY user_id
