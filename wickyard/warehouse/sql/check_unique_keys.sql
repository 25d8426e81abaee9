WITH keyed AS (
    SELECT 'dim_coin' AS table_name, coin_id::VARCHAR AS "primary", coin_code AS "natural" FROM dim_coin
    UNION ALL SELECT 'dim_currency', currency_id::VARCHAR, currency_code FROM dim_currency
    UNION ALL SELECT 'dim_interval', interval_id::VARCHAR, interval_name FROM dim_interval
    UNION ALL SELECT 'dim_time', time_id::VARCHAR, ts_utc::VARCHAR FROM dim_time
    UNION ALL
    SELECT
        'fact_candle', candle_id::VARCHAR, coin_id || '/' || currency_id || '/' || interval_id || '/' || open_time_utc
    FROM fact_candle
    UNION ALL
    SELECT
        'legacy_candles', candle_id::VARCHAR,
        coin_id || '/' || currency_id || '/' || interval_id || '/' || open_time_utc
    FROM legacy_candles
    -- A null key for every table gives an empty one its two rows.
    UNION ALL
    SELECT unnest(['dim_coin', 'dim_currency', 'dim_interval', 'dim_time', 'fact_candle', 'legacy_candles']), NULL, NULL
), copies AS (
    SELECT table_name, key_kind, count(key_value) AS copies
    FROM keyed UNPIVOT INCLUDE NULLS (key_value FOR key_kind IN ("primary", "natural"))
    GROUP BY table_name, key_kind, key_value
)
SELECT
    table_name, key_kind, sum(copies)::BIGINT AS checked_rows, count(*) FILTER (copies > 1) AS repeated_keys,
    checked_rows - count(*) FILTER (copies > 0) AS surplus_rows, max(copies) AS max_copies
FROM copies
GROUP BY table_name, key_kind
