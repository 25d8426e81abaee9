WITH incoming AS (
    SELECT
        coin_id AS coin_code, vs_currency AS currency_code, date_trunc('second', open_time) AS open_time_utc,
        row(date_trunc('second', close_time), *COLUMNS('price|volume'), number_of_trades) AS content
    FROM staging_candles
    WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, vs_currency, open_time_utc ORDER BY batch_id DESC, line_no DESC
    ) = 1
), known AS (
    SELECT
        coin_code, currency_code, open_time_utc,
        row(close_time_utc, *COLUMNS('price|volume'), number_of_trades::BIGINT) AS content
    FROM fact_candle
    JOIN dim_coin USING (coin_id)
    JOIN dim_currency USING (currency_id)
    JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h'
)
SELECT
    coin_code, currency_code, open_time_utc,
    CASE
        WHEN known.content IS NULL THEN 'inserted'
        WHEN known.content IS DISTINCT FROM incoming.content THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM incoming LEFT JOIN known USING (coin_code, currency_code, open_time_utc)
