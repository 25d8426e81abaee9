SELECT DISTINCT date_trunc('second', time) AS ts_utc, epoch(ts_utc)::BIGINT AS time_id
FROM staging_candles UNPIVOT (time FOR role IN (open_time, close_time))
