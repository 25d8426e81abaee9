SELECT DISTINCT
    date_trunc('second', time) AS ts_utc, year(time)::INTEGER AS year, weekofyear(time)::INTEGER AS week_of_year
FROM staging_candles UNPIVOT (time FOR role IN (open_time, close_time))
