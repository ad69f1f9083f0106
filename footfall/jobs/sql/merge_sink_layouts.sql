WITH counts AS (
    SELECT part.user_id, make_timestamp(part.start::BIGINT * 1000) AS session_start_time,
        count_value, window_end_time
    FROM (
        SELECT *, regexp_extract(group_key, '(?s)^(.*)\|(0|-?[1-9][0-9]*)$', ['user_id', 'start'])
            AS part
        FROM aggregated_counts
    )
    WHERE try_cast(part.start AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
)
SELECT user_id, coalesce(total_clicks, count_value) AS total_clicks, session_start_time,
    floor((epoch_us(window_end_time) - epoch_us(session_start_time)) / 1000)::BIGINT - 5000
        AS duration_ms,
    CASE WHEN counts.user_id IS NULL THEN 'results' WHEN results.user_id IS NULL THEN 'counts'
        ELSE 'both' END AS origin,
    (results.total_clicks <> count_value) IS TRUE AS counts_differ
FROM session_results results FULL JOIN counts USING (user_id, session_start_time)
