SELECT DISTINCT candle_id, coin_id, currency_id, interval_id, open_time_utc
FROM legacy_candles
WHERE COLUMNS(['coin_id', 'currency_id', 'interval_id', 'open_time_utc']) IS NOT NULL
QUALIFY candle_id < max(candle_id) OVER (PARTITION BY coin_id, currency_id, interval_id, open_time_utc)
