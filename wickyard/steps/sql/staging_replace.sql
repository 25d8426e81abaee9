SELECT * FROM staging_candles
