WITH sent AS (
    SELECT user_id, ts_ms, url, count(*) AS copies, [
        regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        FOR field IN string_split(rtrim(user_id || ',' || ts_ms || ',' || url, ','), ',')
    ] AS fields
    FROM activity_events WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL AND url IS NOT NULL
    GROUP BY user_id, ts_ms, url
)
SELECT user_id, ts_ms, url,
    CASE WHEN len(fields) <> 3 THEN 'malformed'
        WHEN NOT regexp_full_match(fields[2], '[+-]?[0-9]+')
            OR try_cast(fields[2] AS BIGINT) IS NULL THEN 'error'
        WHEN abs(fields[2]::HUGEINT) > 9223372036854775 THEN 'out_of_range'
        WHEN fields[1] <> user_id OR fields[2]::BIGINT <> ts_ms OR fields[3] <> url THEN 'changed'
    END AS outcome,
    copies
FROM sent WHERE outcome IS NOT NULL
