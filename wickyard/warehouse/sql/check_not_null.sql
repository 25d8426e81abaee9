WITH filled AS (
    SELECT 'staging_candles' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM staging_candles
    UNION ALL BY NAME SELECT 'dim_coin' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_coin
    UNION ALL BY NAME SELECT 'dim_currency' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_currency
    UNION ALL BY NAME SELECT 'dim_interval' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_interval
    UNION ALL BY NAME SELECT 'dim_time' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_time
    UNION ALL BY NAME SELECT 'fact_candle' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM fact_candle
    UNION ALL BY NAME SELECT 'legacy_candles' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM legacy_candles
)
SELECT
    table_name, column_name, total_rows, total_rows - filled_rows AS null_rows,
    starts_with(table_name, 'dim_') OR column_name = 'candle_id' AS required,
    required AND null_rows > 0 AS violated
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled_rows)
