SELECT DISTINCT user_id, make_timestamp(ts_ms * 1000) AS basket_time
FROM stream_events basket
WHERE url = '/basket' AND ts_ms + 1800000 < (FROM watermark) AND NOT EXISTS (
    FROM stream_events paid
    WHERE paid.url = '/pay/done' AND paid.user_id = basket.user_id
        AND paid.ts_ms - basket.ts_ms BETWEEN 1 AND 1800000
)
