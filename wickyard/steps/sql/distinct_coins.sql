SELECT DISTINCT coin_id AS coin_code, symbol, name FROM staging_candles WHERE coin_id IS NOT NULL
