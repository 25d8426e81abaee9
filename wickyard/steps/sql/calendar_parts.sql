SELECT DISTINCT
    date_trunc('second', time) AS ts_utc, time::DATE AS date,
    year(time)::INTEGER AS year, month(time)::INTEGER AS month, day(time)::INTEGER AS day, hour(time)::INTEGER AS hour
FROM staging_candles UNPIVOT (time FOR role IN (open_time, close_time))
