WITH sums AS (
    SELECT
        *, sum(close_price) OVER (series ROWS 19 PRECEDING) AS fast,
        sum(close_price) OVER (series ROWS 49 PRECEDING) AS slow
    FROM fact_candle
    WHERE close_price > 0
    WINDOW series AS (PARTITION BY coin_id, currency_id, interval_id ORDER BY open_time_utc)
    QUALIFY row_number() OVER series >= 50
)
SELECT
    coin_id, currency_id, interval_id, open_time_utc, if(fast * 5 > slow * 2, 'up', 'down') AS direction, close_price,
    fast::DOUBLE / 20 AS fast_average, slow::DOUBLE / 50 AS slow_average
FROM sums
WHERE fast * 5 <> slow * 2
QUALIFY direction <> lag(direction) OVER (PARTITION BY coin_id, currency_id, interval_id ORDER BY open_time_utc)
