WITH ranges AS (
    SELECT
        coin_id, currency_id, open_time_utc, ln(high_price::DOUBLE / low_price::DOUBLE) AS log_range,
        arg_max(log_range, open_time_utc) OVER (PARTITION BY coin_id, currency_id) AS latest
    FROM fact_candle JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h' AND low_price > 0 AND high_price >= low_price
), fitted AS (
    SELECT
        coin_id, currency_id, this.latest, earlier.log_range AS x, this.log_range AS y,
        regr_intercept(y, x) OVER series AS intercept, regr_slope(y, x) OVER series AS slope
    FROM ranges this JOIN ranges earlier USING (coin_id, currency_id)
    WHERE earlier.open_time_utc = this.open_time_utc - INTERVAL 1 HOUR
    WINDOW series AS (PARTITION BY coin_id, currency_id)
)
SELECT
    coin_id, currency_id, count(*) AS examples, intercept, slope,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse, intercept + slope * latest AS next_range
FROM fitted
GROUP BY coin_id, currency_id, intercept, slope, latest
HAVING count(*) >= 48 AND max(x) - min(x) > 1e-9
