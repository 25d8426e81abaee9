SELECT DISTINCT *
FROM legacy_candles
QUALIFY coin_id IS NULL OR currency_id IS NULL OR interval_id IS NULL OR open_time_utc IS NULL
    OR candle_id = max(candle_id) OVER (PARTITION BY coin_id, currency_id, interval_id, open_time_utc)
