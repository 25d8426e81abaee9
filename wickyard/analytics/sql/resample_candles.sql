WITH hourly AS (
    SELECT *, unnest(['day', 'week', 'month']) AS period, volume > 0 AND quote_asset_volume > 0 AS traded
    FROM fact_candle JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h'
)
SELECT
    coin_id, currency_id, period, date_trunc(period, open_time_utc)::DATE AS period_start, count(*) AS hours,
    arg_min(open_price, open_time_utc) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, open_time_utc) AS close_price, sum(volume) AS volume,
    sum(quote_asset_volume) AS quote_asset_volume, sum(number_of_trades)::BIGINT AS number_of_trades,
    (sum(quote_asset_volume) FILTER (traded))::DOUBLE / (sum(volume) FILTER (traded))::DOUBLE AS vwap
FROM hourly
GROUP BY ALL
