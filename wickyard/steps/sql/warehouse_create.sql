SELECT 'dim_coin' AS table_name, count(*) AS row_count FROM dim_coin
UNION ALL SELECT 'dim_currency', count(*) FROM dim_currency
UNION ALL SELECT 'dim_interval', count(*) FROM dim_interval
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_candle', count(*) FROM fact_candle
