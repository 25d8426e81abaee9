WITH RECURSIVE closes AS MATERIALIZED (
    SELECT
        coin_id, currency_id, interval_id, open_time_utc, close_price::DOUBLE AS price,
        row_number() OVER (PARTITION BY coin_id, currency_id, interval_id ORDER BY open_time_utc) AS step
    FROM fact_candle
    WHERE close_price > 0
), averages AS (
    SELECT * EXCLUDE (price), price AS ema_12, price AS ema_26, 0::DOUBLE AS macd_signal FROM closes WHERE step = 1
    UNION ALL
    SELECT
        closes.* EXCLUDE (price),
        ema_12 + (price - ema_12) * 2 / 13 AS fast,
        ema_26 + (price - ema_26) * 2 / 27 AS slow,
        macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM closes JOIN averages USING (coin_id, currency_id, interval_id)
    WHERE closes.step = averages.step + 1
)
SELECT coin_id, currency_id, interval_id, open_time_utc, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal
FROM averages
