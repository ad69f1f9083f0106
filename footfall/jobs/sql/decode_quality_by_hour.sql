SELECT topic_partition, date_trunc('hour', broker_time) AS hour_start, count(*) AS records,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(*) FILTER (reason = 'error') AS errors,
    count(*) FILTER (reason = 'out_of_range') AS out_of_range,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM decoded GROUP BY ALL
