WITH RECURSIVE hourly AS (
    FROM fact_candle JOIN dim_interval USING (interval_id) WHERE interval_name = '1h'
), grid AS (
    SELECT
        coin_id, currency_id, min(open_time_utc) AS first_open,
        unnest(generate_series(date_trunc('hour', min(open_time_utc)), max(open_time_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM hourly
    GROUP BY coin_id, currency_id
), wanted AS MATERIALIZED (
    SELECT coin_id, currency_id, hour_utc FROM grid WHERE hour_utc >= first_open
    EXCEPT SELECT coin_id, currency_id, open_time_utc FROM hourly WHERE COLUMNS('price|volume|trades') IS NOT NULL
), requests AS (
    SELECT coin_id, currency_id, min(hour_utc) AS start_time FROM wanted GROUP BY ALL
    UNION ALL
    SELECT coin_id, currency_id, min(hour_utc)
    FROM requests JOIN wanted USING (coin_id, currency_id)
    WHERE hour_utc >= start_time + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT
    requests.coin_id, currency_id, start_time, coalesce(pair, upper(coin_code) || 'USDT') AS pair,
    max(hour_utc) AS last_wanted, count(*)::INTEGER AS wanted_hours
FROM requests
JOIN wanted USING (coin_id, currency_id)
JOIN dim_coin USING (coin_id)
LEFT JOIN coin_pairs ON coin_pairs.coin_id = coin_code
WHERE hour_utc BETWEEN start_time AND start_time + INTERVAL 23 HOUR
GROUP BY ALL
