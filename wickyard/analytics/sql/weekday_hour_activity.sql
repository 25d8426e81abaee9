WITH hourly AS (
    SELECT *, quote_asset_volume::DOUBLE AS turnover
    FROM fact_candle
    JOIN dim_interval USING (interval_id) JOIN dim_currency USING (currency_id) JOIN dim_time ON ts_utc = open_time_utc
    WHERE interval_name = '1h' AND quote_asset_volume >= 0
)
SELECT
    currency_code, day_of_week, hour, count(*) AS candles, avg(turnover) AS mean_turnover,
    median(turnover) AS median_turnover,
    sum(turnover) / nullif(sum(sum(turnover)) OVER (PARTITION BY currency_code), 0) AS turnover_share
FROM hourly
GROUP BY currency_code, day_of_week, hour
