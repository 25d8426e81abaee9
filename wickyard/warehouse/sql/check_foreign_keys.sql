WITH facts AS (
    SELECT 'fact_candle' AS table_name, * FROM fact_candle UNION SELECT 'legacy_candles', * FROM legacy_candles
), unmatched (table_name, candle_id, column_name, missing_id, missing_time) AS (
    SELECT table_name, candle_id, 'coin_id', coin_id, NULL FROM facts ANTI JOIN dim_coin USING (coin_id)
    UNION ALL
    SELECT table_name, candle_id, 'currency_id', currency_id, NULL FROM facts ANTI JOIN dim_currency USING (currency_id)
    UNION ALL
    SELECT table_name, candle_id, 'interval_id', interval_id, NULL FROM facts ANTI JOIN dim_interval USING (interval_id)
    UNION ALL
    SELECT table_name, candle_id, 'open_time_utc', NULL, open_time_utc
    FROM facts
    ANTI JOIN dim_time ON ts_utc = open_time_utc
    UNION ALL
    SELECT table_name, candle_id, 'close_time_utc', NULL, close_time_utc
    FROM facts
    ANTI JOIN dim_time ON ts_utc = close_time_utc
)
FROM unmatched WHERE missing_id IS NOT NULL OR missing_time IS NOT NULL
