WITH described AS (
    FROM fact_candle JOIN dim_interval USING (interval_id)
), rolled_up AS (
    SELECT
        long.candle_id,
        count(hour.candle_id) AS stored_hours,
        arg_min(hour.open_price, hour.open_time_utc) AS first_open,
        max(hour.high_price) AS highest,
        min(hour.low_price) AS lowest,
        arg_max(hour.close_price, hour.open_time_utc) AS last_close,
        sum(hour.volume) AS coins,
        sum(hour.quote_asset_volume) AS turnover,
        sum(hour.number_of_trades) AS trades
    FROM described long
    LEFT JOIN (FROM described WHERE interval_name = '1h') hour
        ON hour.coin_id = long.coin_id
        AND hour.currency_id = long.currency_id
        AND hour.open_time_utc >= long.open_time_utc
        AND hour.open_time_utc < long.open_time_utc + to_seconds(long.interval_seconds)
        AND (epoch_us(hour.open_time_utc) - epoch_us(long.open_time_utc)) % 3600000000 = 0
    WHERE long.interval_seconds > 3600 AND long.interval_seconds % 3600 = 0
    GROUP BY long.candle_id
), compared AS (
    SELECT
        *,
        (interval_seconds // 3600)::BIGINT AS expected_hours,
        concat_ws(
            ',',
            if(open_price IS DISTINCT FROM first_open, 'open_price', NULL),
            if(high_price IS DISTINCT FROM highest, 'high_price', NULL),
            if(low_price IS DISTINCT FROM lowest, 'low_price', NULL),
            if(close_price IS DISTINCT FROM last_close, 'close_price', NULL),
            if(volume IS DISTINCT FROM coins, 'volume', NULL),
            if(quote_asset_volume IS DISTINCT FROM turnover, 'quote_asset_volume', NULL),
            if(number_of_trades IS DISTINCT FROM trades, 'number_of_trades', NULL)
        ) AS differing
    FROM described JOIN rolled_up USING (candle_id)
)
SELECT
    candle_id, coin_id, currency_id, interval_id, open_time_utc, expected_hours, stored_hours,
    CASE WHEN stored_hours < expected_hours THEN 'incomplete' WHEN differing = '' THEN 'agrees' ELSE 'differs' END
        AS verdict,
    if(verdict = 'differs', differing, NULL) AS differing_measures
FROM compared
