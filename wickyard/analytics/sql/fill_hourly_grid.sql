WITH hourly AS (
    FROM fact_candle JOIN dim_interval USING (interval_id) WHERE interval_name = '1h'
), grid AS (
    SELECT
        coin_id, currency_id, min(open_time_utc) AS first_open,
        unnest(generate_series(date_trunc('hour', min(open_time_utc)), max(open_time_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM hourly
    GROUP BY coin_id, currency_id
)
SELECT
    grid.coin_id, grid.currency_id, hour_utc, known.close_price, known.open_time_utc AS source_time,
    if(own.candle_id IS NULL, 0, own.volume) AS volume, own.candle_id IS NULL AS is_filled
FROM grid
ASOF LEFT JOIN (FROM hourly WHERE close_price IS NOT NULL) known
    ON known.coin_id = grid.coin_id AND known.currency_id = grid.currency_id AND known.open_time_utc <= hour_utc
LEFT JOIN hourly own
    ON own.coin_id = grid.coin_id AND own.currency_id = grid.currency_id AND own.open_time_utc = hour_utc
WHERE hour_utc >= first_open
