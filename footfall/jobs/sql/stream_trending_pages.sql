SELECT make_timestamp(start_ms * 1000) AS window_start,
    row_number() OVER (PARTITION BY start_ms ORDER BY count(*) DESC, url)::INTEGER AS place,
    url, count(*) AS page_views
FROM (SELECT url, (ts_ms // 900000 - unnest([0, 1, 2, 3])) * 900000 AS start_ms FROM stream_events)
WHERE start_ms + 3600000 <= (FROM watermark) GROUP BY start_ms, url QUALIFY place <= 5
