WITH staged AS (
    SELECT * REPLACE (
        date_trunc('second', extracted_at_utc) AS extracted_at_utc,
        date_trunc('second', open_time) AS open_time,
        date_trunc('second', close_time) AS close_time
    )
    FROM staging_candles
    WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
)
SELECT
    coin_id, vs_currency, open_time, extracted_at_utc, batch_id, close_time,
    open_price, high_price, low_price, close_price, volume, quote_asset_volume, number_of_trades
FROM staged
WHERE extracted_at_utc <= TIMESTAMPTZ '2021-01-10 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY coin_id, vs_currency, open_time ORDER BY extracted_at_utc DESC, batch_id DESC, line_no DESC
) = 1
