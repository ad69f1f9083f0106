SELECT topic_partition, record_offset, record_value, line, reason
FROM decoded WHERE reason IS NOT NULL
