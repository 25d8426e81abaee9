WITH entries AS (
    SELECT
        snapshot_id, vs_currency, try_strptime(extracted_at_utc, '%Y%m%dT%H%M%SZ') AS extracted,
        unnest(market_data, recursive := true), generate_subscripts(market_data, 1) AS position
    FROM candle_snapshots
    WHERE strftime(try_strptime(extracted_at_utc, '%Y%m%dT%H%M%SZ'), '%Y%m%dT%H%M%SZ') = extracted_at_utc
), candles AS (
    SELECT * REPLACE (
        date_trunc('second', epoch_ms(open_time)) AS open_time, date_trunc('second', epoch_ms(close_time)) AS close_time
    )
    FROM entries
)
SELECT
    coin_id, vs_currency, open_time, snapshot_id, close_time,
    open_price, high_price, low_price, close_price, volume, quote_asset_volume, number_of_trades
FROM candles
WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time']) IS NOT NULL AND extracted > close_time
QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, open_time ORDER BY snapshot_id, position) = 1
