WITH hourly AS (
    FROM fact_candle JOIN dim_interval USING (interval_id) WHERE interval_name = '1h'
), moves AS (
    SELECT
        this.coin_id, this.currency_id, this.open_time_utc::DATE AS day,
        CASE WHEN this.close_price > 0 AND earlier.close_price > 0
            THEN ln(this.close_price::DOUBLE / earlier.close_price::DOUBLE) END AS log_return,
        CASE WHEN this.low_price > 0 AND this.high_price >= this.low_price
            THEN ln(this.high_price::DOUBLE / this.low_price::DOUBLE) END AS log_range
    FROM hourly this LEFT JOIN hourly earlier
        ON earlier.coin_id = this.coin_id AND earlier.currency_id = this.currency_id
        AND earlier.open_time_utc = this.open_time_utc - INTERVAL 1 HOUR
)
SELECT
    coin_id, currency_id, day, count(log_return) AS return_hours, count(log_range) AS range_hours,
    sqrt(sum(log_return ** 2)) AS realized_vol, sqrt(sum(log_range ** 2) / (4 * ln(2))) AS range_vol
FROM moves
GROUP BY ALL
