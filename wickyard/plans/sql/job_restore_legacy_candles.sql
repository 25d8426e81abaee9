WITH last_versions AS (
    FROM legacy_candles
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, currency_id, interval_id, open_time_utc ORDER BY candle_id DESC
    ) = 1
)
SELECT * REPLACE (
    (SELECT coalesce(max(candle_id), 0) FROM fact_candle)
    + row_number() OVER (ORDER BY open_time_utc, coin_id, currency_id, interval_id) AS candle_id
)
FROM last_versions ANTI JOIN fact_candle USING (coin_id, currency_id, interval_id, open_time_utc)
WHERE coin_id IN (SELECT coin_id FROM dim_coin)
    AND currency_id IN (SELECT currency_id FROM dim_currency)
    AND interval_id IN (SELECT interval_id FROM dim_interval)
    AND open_time_utc IN (SELECT ts_utc FROM dim_time)
    AND close_time_utc IN (SELECT ts_utc FROM dim_time)
