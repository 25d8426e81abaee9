WITH incoming AS (
    SELECT DISTINCT coin_id AS coin_code, vs_currency AS currency_code, date_trunc('second', open_time) AS open_time_utc
    FROM staging_candles
    WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
), known AS (
    FROM fact_candle
    JOIN dim_coin USING (coin_id)
    JOIN dim_currency USING (currency_id)
    JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h'
)
SELECT
    coin_code, currency_code, open_time_utc,
    coalesce(
        known.candle_id,
        (SELECT coalesce(max(candle_id), 0) FROM fact_candle)
            + row_number() OVER (PARTITION BY known.candle_id IS NULL ORDER BY open_time_utc, coin_code, currency_code)
    ) AS candle_id,
    known.candle_id IS NULL AS is_new
FROM incoming LEFT JOIN known USING (coin_code, currency_code, open_time_utc)
