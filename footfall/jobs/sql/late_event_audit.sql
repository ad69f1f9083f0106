SELECT topic_partition, record_offset, user_id, ts_ms,
    max(ts_ms) OVER (PARTITION BY topic_partition ORDER BY record_offset) - ts_ms AS behind_ms,
    behind_ms >= 10000 AS too_late
FROM topic_events QUALIFY behind_ms > 5000
