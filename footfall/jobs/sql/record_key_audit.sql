SELECT user_id, count(*) AS total_events, count(*) FILTER (record_key IS NULL) AS keyless_events,
    count(*) FILTER (record_key <> encode(user_id)) AS mismatched_events,
    count(DISTINCT topic_partition) AS partitions_used
FROM topic_events GROUP BY user_id
HAVING keyless_events > 0 OR mismatched_events > 0 OR partitions_used > 1
