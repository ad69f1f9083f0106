SELECT url, count(*) AS page_views, count(DISTINCT (user_id, first_ts)) AS sessions,
    count(*) FILTER (click_number = 1) AS entries, count(*) FILTER (next_url IS NULL) AS exits,
    count(*) FILTER (click_number = 1 AND next_url IS NULL) AS bounces,
    avg(dwell_ms) AS mean_dwell_ms
FROM clicks GROUP BY url
