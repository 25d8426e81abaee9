SELECT snapshot_id, extracted_at_utc, vs_currency, unnest(market_data, recursive := true)
FROM (SELECT DISTINCT * FROM candle_snapshots)
