WITH closes AS (
    SELECT coin_id, currency_id, open_time_utc, close_price
    FROM fact_candle JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h' AND close_price > 0
), latest AS (
    FROM closes JOIN dim_coin USING (coin_id) JOIN dim_currency USING (currency_id)
    QUALIFY open_time_utc = max(open_time_utc) OVER (PARTITION BY coin_id, currency_id)
)
SELECT
    coin_code, currency_code, symbol, name, latest.open_time_utc, latest.close_price,
    earlier.open_time_utc AS reference_time, earlier.close_price AS reference_price,
    latest.close_price::DOUBLE / earlier.close_price::DOUBLE - 1 AS change
FROM latest ASOF LEFT JOIN closes earlier
    ON earlier.coin_id = latest.coin_id AND earlier.currency_id = latest.currency_id
    AND earlier.open_time_utc <= latest.open_time_utc - INTERVAL 24 HOUR
