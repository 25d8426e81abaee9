SELECT
    coin_id, vs_currency, open_time, extracted_at_utc, batch_id, close_price, volume, count(*) OVER series AS rows_seen
FROM staging_candles
WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_price']) IS NOT NULL
WINDOW series AS (PARTITION BY coin_id, vs_currency)
QUALIFY row_number() OVER (
    series ORDER BY open_time DESC, extracted_at_utc DESC NULLS LAST, batch_id DESC, line_no DESC
) = 1
