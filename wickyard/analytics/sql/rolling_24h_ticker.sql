SELECT
    coin_id, currency_id, open_time_utc, count(*) OVER last_day AS hours,
    max(high_price) OVER last_day AS high_24h, min(low_price) OVER last_day AS low_24h,
    sum(volume) OVER last_day AS volume_24h, (sum(number_of_trades) OVER last_day)::BIGINT AS trades_24h,
    (sum(quote_asset_volume) FILTER (volume > 0 AND quote_asset_volume > 0) OVER last_day)::DOUBLE
        / (sum(volume) FILTER (volume > 0 AND quote_asset_volume > 0) OVER last_day)::DOUBLE AS vwap_24h
FROM fact_candle JOIN dim_interval USING (interval_id)
WHERE interval_name = '1h'
WINDOW last_day AS (PARTITION BY coin_id, currency_id ORDER BY epoch_us(open_time_utc) RANGE 86_399_999_999 PRECEDING)
