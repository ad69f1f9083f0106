SELECT topic_partition, record_offset, user_id, ts_ms, url,
    make_timestamp(ts_ms * 1000) AS event_time
FROM topic_events
