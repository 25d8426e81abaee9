WITH days AS (
    SELECT
        currency_id, open_time_utc::DATE AS day, coin_id,
        arg_min(open_price, open_time_utc) AS day_open, arg_max(close_price, open_time_utc) AS day_close
    FROM fact_candle JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h' AND open_price > 0 AND close_price > 0
    GROUP BY ALL
), moves AS (
    SELECT *, if(day_close > day_open, 'gainer', 'loser') AS side, day_close::DOUBLE / day_open::DOUBLE - 1 AS change
    FROM days
    WHERE day_close <> day_open
)
SELECT
    currency_id, day, side,
    (
        row_number() OVER (PARTITION BY currency_id, day, side ORDER BY round(abs(change), 9) DESC, coin_id)
    )::INTEGER AS rank,
    coin_id, day_open, day_close, change
FROM moves
QUALIFY rank <= 10
