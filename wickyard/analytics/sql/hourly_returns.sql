WITH closes AS (
    SELECT coin_id, currency_id, open_time_utc, close_price::DOUBLE AS price
    FROM fact_candle JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h' AND close_price > 0
)
SELECT
    coin_id, currency_id, open_time_utc,
    price / max(price) OVER (
        series RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ) - 1 AS return_1h,
    price / max(price) OVER (
        series RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING
    ) - 1 AS return_24h,
    price / max(price) OVER (
        series RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING
    ) - 1 AS return_168h,
    ln(1 + return_1h) AS log_return,
    price / first(price) OVER series AS growth
FROM closes
WINDOW series AS (PARTITION BY coin_id, currency_id ORDER BY open_time_utc)
