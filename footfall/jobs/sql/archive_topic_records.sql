SELECT record_offset, topic_partition, topic, record_key, record_value, broker_time, timestamp_type
FROM user_activity
