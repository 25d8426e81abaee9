WITH hourly AS (
    SELECT
        *, unnest(['day', 'month', 'year', 'currency']) AS level,
        unnest(
            [printf('%04d-%02d-%02d', year, month, day), printf('%04d-%02d', year, month), printf('%04d', year), 'all']
        ) AS period
    FROM fact_candle
    JOIN dim_interval USING (interval_id) JOIN dim_currency USING (currency_id) JOIN dim_time ON ts_utc = open_time_utc
    WHERE interval_name = '1h'
)
SELECT
    currency_code, period, level, count(*) AS candles, count(DISTINCT coin_id) FILTER (volume > 0) AS active_coins,
    sum(quote_asset_volume) AS turnover, sum(number_of_trades)::BIGINT AS trades
FROM hourly
GROUP BY ALL
