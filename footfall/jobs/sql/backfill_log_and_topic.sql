WITH marked AS (
    SELECT *,
        if(ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) <= 5000, NULL, ts_ms)
            AS opening
    FROM (SELECT user_id, ts_ms, url, count(*) AS logged FROM logged_events GROUP BY ALL)
    FULL JOIN (SELECT user_id, ts_ms, url, count(*) AS sent FROM topic_events GROUP BY ALL)
        USING (user_id, ts_ms, url)
)
SELECT user_id, sum(greatest(logged, sent))::BIGINT AS total_clicks,
    make_timestamp(first_ts * 1000) AS session_start_time,
    CASE WHEN count(sent) = 0 THEN 'log' WHEN count(logged) = 0 THEN 'topic' ELSE 'both' END
        AS origin
FROM (SELECT *, max(opening) OVER (PARTITION BY user_id ORDER BY ts_ms) AS first_ts FROM marked)
GROUP BY user_id, first_ts
