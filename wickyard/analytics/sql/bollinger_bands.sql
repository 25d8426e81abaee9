SELECT
    coin_id, currency_id, interval_id, open_time_utc, close_price,
    avg(close_price::DOUBLE) OVER recent AS middle_band,
    middle_band + 2 * stddev_pop(close_price::DOUBLE) OVER recent AS upper_band,
    middle_band - 2 * stddev_pop(close_price::DOUBLE) OVER recent AS lower_band
FROM fact_candle
WHERE close_price > 0
WINDOW recent AS (PARTITION BY coin_id, currency_id, interval_id ORDER BY open_time_utc ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
