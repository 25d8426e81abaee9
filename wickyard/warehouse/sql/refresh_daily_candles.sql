WITH hours AS (
    FROM (
        SELECT
            coin_id AS coin_code, vs_currency AS currency_code, date_trunc('second', open_time) AS opened,
            open_price, high_price, low_price, close_price, volume, batch_id, line_no
        FROM staging_candles
        WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
        UNION ALL
        SELECT
            coin_code, currency_code, open_time_utc, open_price, high_price, low_price, close_price, volume, NULL, NULL
        FROM fact_candle
        JOIN dim_coin USING (coin_id)
        JOIN dim_currency USING (currency_id)
        JOIN dim_interval USING (interval_id)
        WHERE interval_name = '1h'
    )
    QUALIFY row_number() OVER (
        PARTITION BY coin_code, currency_code, opened ORDER BY batch_id DESC NULLS LAST, line_no DESC
    ) = 1
)
SELECT
    coin_code, currency_code, opened::DATE AS day, count(*) AS hours,
    arg_min(open_price, opened) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, opened) AS close_price, sum(volume) AS volume, count(batch_id) > 0 AS refreshed
FROM hours
GROUP BY ALL
