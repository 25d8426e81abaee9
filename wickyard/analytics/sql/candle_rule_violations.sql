WITH judged AS (
    SELECT
        candle_id, coin_id, open_time_utc,
        open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
            OR volume IS NULL OR quote_asset_volume IS NULL OR number_of_trades IS NULL AS null_measure,
        least(open_price, high_price, low_price, close_price) <= 0 AS nonpositive_price,
        high_price < low_price AS high_below_low,
        greatest(open_price, close_price) > high_price OR least(open_price, close_price) < low_price AS outside_range,
        volume < 0 OR quote_asset_volume < 0 OR number_of_trades < 0 AS negative_amount,
        volume > 0 AND number_of_trades = 0 AS volume_without_trades,
        close_time_utc <> open_time_utc + to_seconds(interval_seconds - 1) AS wrong_length
    FROM fact_candle LEFT JOIN dim_interval USING (interval_id)
)
SELECT candle_id, rule, coin_id, open_time_utc
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (candle_id, coin_id, open_time_utc)) INTO NAME rule VALUE broken)
WHERE broken
