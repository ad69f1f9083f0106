WITH spells AS (
    SELECT topic_partition, broker_time AS silent_from,
        lead(broker_time) OVER (PARTITION BY topic_partition ORDER BY broker_time) AS silent_until
    FROM user_activity QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 10000000
)
SELECT spells.*, count(broker_time) AS other_records
FROM spells LEFT JOIN user_activity ON broker_time > silent_from AND broker_time < silent_until
GROUP BY ALL
