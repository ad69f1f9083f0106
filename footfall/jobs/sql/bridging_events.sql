SELECT own.topic_partition, own.record_offset, own.user_id, own.ts_ms,
    max(other.ts_ms) FILTER (other.ts_ms <= own.ts_ms) AS before_ms,
    min(other.ts_ms) FILTER (other.ts_ms >= own.ts_ms) AS after_ms
FROM topic_events own
JOIN topic_events other ON other.user_id = own.user_id
    AND other.ts_ms BETWEEN own.ts_ms - 5000 AND own.ts_ms + 5000
    AND (other.broker_time, other.topic_partition, other.record_offset)
        < (own.broker_time, own.topic_partition, own.record_offset)
GROUP BY ALL HAVING after_ms - before_ms > 5000
