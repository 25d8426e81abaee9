WITH entries AS (
    SELECT *, unnest(market_data) AS c, generate_subscripts(market_data, 1) - 1 AS position
    FROM (SELECT DISTINCT * FROM candle_snapshots)
)
SELECT
    snapshot_id, position::INTEGER AS position, coin_id AS envelope_coin_id,
    CASE WHEN strftime(try_strptime(extracted_at_utc, '%Y%m%dT%H%M%SZ'), '%Y%m%dT%H%M%SZ') = extracted_at_utc
        THEN try_strptime(extracted_at_utc, '%Y%m%dT%H%M%SZ') END AS extracted_at_utc,
    c.coin_id, c.symbol, c.name, vs_currency,
    date_trunc('second', epoch_ms(c.open_time)) AS open_time,
    date_trunc('second', epoch_ms(c.close_time)) AS close_time,
    c.open_price, c.high_price, c.low_price, c.close_price, c.volume, c.quote_asset_volume, c.number_of_trades
FROM entries
