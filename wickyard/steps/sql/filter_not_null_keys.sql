SELECT batch_id, line_no, key, code FROM staging_candles UNPIVOT (code FOR key IN (coin_id, vs_currency))
UNION ALL BY NAME
SELECT batch_id, line_no, key, date_trunc('second', instant) AS time
FROM staging_candles UNPIVOT (instant FOR key IN (open_time, close_time))
