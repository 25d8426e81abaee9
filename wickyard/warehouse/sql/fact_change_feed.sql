WITH incoming AS (
    SELECT *, coin_id AS coin_code, vs_currency AS currency_code, date_trunc('second', open_time) AS open_time_utc
    FROM staging_candles
    WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, vs_currency, open_time_utc ORDER BY batch_id DESC, line_no DESC
    ) = 1
), known AS (
    FROM fact_candle
    JOIN dim_coin USING (coin_id)
    JOIN dim_currency USING (currency_id)
    JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h'
)
SELECT
    coin_code, currency_code, open_time_utc, if(candle_id IS NULL, 'insert', 'update') AS action, candle_id,
    CASE WHEN candle_id IS NOT NULL THEN concat_ws(
        ',',
        if(known.close_time_utc <> date_trunc('second', incoming.close_time), 'close_time', NULL),
        if(known.open_price IS DISTINCT FROM incoming.open_price, 'open_price', NULL),
        if(known.high_price IS DISTINCT FROM incoming.high_price, 'high_price', NULL),
        if(known.low_price IS DISTINCT FROM incoming.low_price, 'low_price', NULL),
        if(known.close_price IS DISTINCT FROM incoming.close_price, 'close_price', NULL),
        if(known.volume IS DISTINCT FROM incoming.volume, 'volume', NULL),
        if(known.quote_asset_volume IS DISTINCT FROM incoming.quote_asset_volume, 'quote_asset_volume', NULL),
        if(known.number_of_trades IS DISTINCT FROM incoming.number_of_trades, 'number_of_trades', NULL)
    ) END AS changed_columns,
    known.close_price AS old_close_price, incoming.close_price AS new_close_price,
    known.volume AS old_volume, incoming.volume AS new_volume
FROM incoming LEFT JOIN known USING (coin_code, currency_code, open_time_utc)
WHERE changed_columns IS DISTINCT FROM ''
