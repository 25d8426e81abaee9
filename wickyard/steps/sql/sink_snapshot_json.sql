SELECT extracted_at_utc, coin_id, vs_currency, source, market_data FROM (SELECT DISTINCT * FROM candle_snapshots)
