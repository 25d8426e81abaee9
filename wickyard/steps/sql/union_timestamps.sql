SELECT DISTINCT date_trunc('second', time) AS ts_utc
FROM staging_candles UNPIVOT (time FOR role IN (open_time, close_time))
