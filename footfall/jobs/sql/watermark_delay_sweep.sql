WITH seen AS (
    SELECT user_id, ts_ms,
        max(ts_ms) OVER (PARTITION BY topic_partition ORDER BY broker_time, record_offset)
            AS partition_newest,
        max(ts_ms) OVER (ORDER BY broker_time, topic_partition, record_offset) AS topic_newest
    FROM topic_events
)
SELECT time_scope, delay_ms, count(user_id) AS late_events, count(DISTINCT user_id) AS late_users,
    (SELECT count(*) FROM seen) AS total_events
FROM (
    SELECT time_scope, unnest([0, 1000, 5000, 30000, 300000, 3600000]::BIGINT[]) AS delay_ms
    FROM (VALUES ('partition'), ('topic')) scopes(time_scope)
)
LEFT JOIN seen
    ON ts_ms + 5000 <= if(time_scope = 'topic', topic_newest, partition_newest) - delay_ms
GROUP BY time_scope, delay_ms
