SELECT DISTINCT vs_currency AS currency_code FROM staging_candles WHERE vs_currency IS NOT NULL
