SELECT own.url,
    row_number() OVER (
        PARTITION BY own.url ORDER BY count(DISTINCT (user_id, first_ts)) DESC, other.url
    )::INTEGER AS place,
    other.url AS other_url, count(DISTINCT (user_id, first_ts)) AS sessions
FROM (
    SELECT user_id, first_ts, url, click_number + unnest([-3, -2, -1, 1, 2, 3]) AS click_number
    FROM clicks
) own
JOIN (SELECT user_id, first_ts, url, click_number FROM clicks) other
    USING (user_id, first_ts, click_number)
WHERE own.url <> other.url GROUP BY own.url, other.url QUALIFY place <= 5
