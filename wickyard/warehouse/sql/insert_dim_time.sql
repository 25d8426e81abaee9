WITH seconds AS (
    SELECT DISTINCT date_trunc('second', unnest([open_time, close_time])) AS ts_utc FROM staging_candles
)
SELECT
    epoch(ts_utc)::BIGINT AS time_id, ts_utc, ts_utc::DATE AS date,
    year(ts_utc)::INTEGER AS year, month(ts_utc)::INTEGER AS month, day(ts_utc)::INTEGER AS day,
    hour(ts_utc)::INTEGER AS hour,
    dayofweek(ts_utc)::INTEGER AS day_of_week, weekofyear(ts_utc)::INTEGER AS week_of_year
FROM seconds
WHERE ts_utc IS NOT NULL AND epoch(ts_utc) NOT IN (SELECT time_id FROM dim_time)
