SELECT
    batch_id, line_no, dim_coin.coin_id AS coin_key, currency_id, interval_id,
    opens.time_id AS open_time_id, closes.time_id AS close_time_id,
    CASE
        WHEN coin_key IS NULL THEN 'coin'
        WHEN currency_id IS NULL THEN 'currency'
        WHEN interval_id IS NULL THEN 'interval'
        WHEN open_time_id IS NULL THEN 'open_time'
        WHEN close_time_id IS NULL THEN 'close_time'
    END AS missing
FROM (
    SELECT *, (SELECT interval_id FROM dim_interval WHERE interval_name = '1h') AS interval_id FROM staging_candles
) staged
LEFT JOIN dim_coin ON coin_code = staged.coin_id
LEFT JOIN dim_currency ON currency_code = vs_currency
LEFT JOIN dim_time opens ON opens.ts_utc = date_trunc('second', open_time)
LEFT JOIN dim_time closes ON closes.ts_utc = date_trunc('second', close_time)
