WITH facts AS (
    SELECT 'fact_candle' AS table_name, * FROM fact_candle UNION ALL SELECT 'legacy_candles', * FROM legacy_candles
), keys AS (
    SELECT table_name, 'natural' AS key_kind, coin_id, currency_id, interval_id, open_time_utc
    FROM facts
    WHERE COLUMNS(['coin_id', 'currency_id', 'interval_id', 'open_time_utc']) IS NOT NULL
    UNION ALL BY NAME SELECT table_name, 'primary' AS key_kind, candle_id FROM facts
    UNION ALL BY NAME SELECT 'dim_coin' AS table_name, 'primary' AS key_kind, coin_id FROM dim_coin
    UNION ALL BY NAME SELECT 'dim_coin' AS table_name, 'natural' AS key_kind, coin_code FROM dim_coin
    UNION ALL BY NAME SELECT 'dim_currency' AS table_name, 'primary' AS key_kind, currency_id FROM dim_currency
    UNION ALL BY NAME SELECT 'dim_currency' AS table_name, 'natural' AS key_kind, currency_code FROM dim_currency
    UNION ALL BY NAME SELECT 'dim_interval' AS table_name, 'primary' AS key_kind, interval_id FROM dim_interval
    UNION ALL BY NAME SELECT 'dim_interval' AS table_name, 'natural' AS key_kind, interval_name FROM dim_interval
    UNION ALL BY NAME SELECT 'dim_time' AS table_name, 'primary' AS key_kind, time_id FROM dim_time
    UNION ALL BY NAME SELECT 'dim_time' AS table_name, 'natural' AS key_kind, ts_utc FROM dim_time
)
SELECT *, count(*) AS copies FROM keys GROUP BY ALL HAVING copies > 1
