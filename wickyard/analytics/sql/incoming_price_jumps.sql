WITH staged AS (
    SELECT batch_id, line_no, coin_id, vs_currency, date_trunc('second', open_time) AS open_time, close_price
    FROM staging_candles
), closes AS (
    SELECT coin_code, currency_code, open_time_utc AS reference_time, close_price AS reference_price
    FROM fact_candle
    JOIN dim_coin USING (coin_id)
    JOIN dim_currency USING (currency_id)
    JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h' AND close_price > 0
)
SELECT staged.*, reference_time, reference_price, close_price::DOUBLE / reference_price::DOUBLE - 1 AS change
FROM staged ASOF JOIN closes ON coin_code = coin_id AND currency_code = vs_currency AND reference_time < open_time
WHERE reference_time >= open_time - INTERVAL 24 HOUR AND abs(close_price - reference_price) * 20 > reference_price
