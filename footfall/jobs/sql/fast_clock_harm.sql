WITH seen AS (
    SELECT user_id AS harmed_user, ts_ms, epoch_us(broker_time) // 1000 AS arrival_ms,
        max({'ts_ms': ts_ms, 'user_id': user_id})
            OVER (ORDER BY broker_time, topic_partition, record_offset) AS newest
    FROM topic_events
)
SELECT newest.user_id AS user_id, count(*) AS harmed_events,
    count(DISTINCT harmed_user) AS harmed_users, max(newest.ts_ms - arrival_ms) AS max_lead_ms
FROM seen
WHERE newest.ts_ms - ts_ms >= 10000 AND arrival_ms - ts_ms < 10000 AND newest.user_id <> harmed_user
GROUP BY ALL
