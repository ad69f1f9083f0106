WITH reached AS (
    SELECT DISTINCT ts_ms, min(epoch_us(broker_time) // 1000) OVER (ORDER BY ts_ms DESC) AS at_ms
    FROM topic_events
),
completed AS (
    SELECT s.user_id, first_ts, last_ts, max(epoch_us(broker_time) // 1000) AS complete_ms
    FROM topic_events e ASOF JOIN topic_sessions s ON e.user_id = s.user_id AND ts_ms >= first_ts
    GROUP BY ALL
),
judged AS (
    SELECT last_ts, at_ms, first_ts <= 0 OR coalesce(complete_ms > at_ms, false) AS is_late,
        if(is_late, NULL, at_ms - last_ts) AS wait_ms
    FROM completed ASOF LEFT JOIN reached ON last_ts + 10000 <= ts_ms
)
SELECT epoch_ms(last_ts)::DATE AS session_day, count(wait_ms) AS closed_sessions,
    count(*) FILTER (NOT is_late AND at_ms IS NULL) AS open_sessions,
    count(*) FILTER (is_late) AS late_sessions,
    sum(wait_ms)::DOUBLE / count(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms
FROM judged GROUP BY session_day
