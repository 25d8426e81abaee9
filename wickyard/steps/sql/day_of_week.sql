SELECT DISTINCT date_trunc('second', time) AS ts_utc, dayofweek(time)::INTEGER AS day_of_week
FROM staging_candles UNPIVOT (time FOR role IN (open_time, close_time))
