WITH series AS (
    SELECT
        coin_id, currency_id, interval_id, interval_seconds AS step, count(*) AS candles,
        count(*) FILTER (
            list_count(
                [open_price, high_price, low_price, close_price, volume, quote_asset_volume, number_of_trades]
            ) = 7
        ) AS complete_candles,
        min(open_time_utc) AS first_open, max(open_time_utc) AS last_open,
        (SELECT max(open_time_utc) FROM fact_candle) AS newest
    FROM fact_candle JOIN dim_interval USING (interval_id)
    WHERE interval_seconds > 0
    GROUP BY coin_id, currency_id, interval_id, interval_seconds
)
SELECT
    * EXCLUDE (step, newest),
    1 + floor((epoch(last_open) - epoch(first_open)) / step)::BIGINT AS expected_candles,
    candles / expected_candles AS coverage,
    floor(epoch(newest) - epoch(last_open))::BIGINT AS seconds_behind,
    seconds_behind > 24 * step AS is_stale
FROM series
