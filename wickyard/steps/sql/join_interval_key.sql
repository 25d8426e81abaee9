SELECT
    batch_id, line_no,
    (
        SELECT coalesce(max(interval_id) FILTER (interval_name = '1h'), max(interval_id) + 1, 1) FROM dim_interval
    ) AS interval_id
FROM staging_candles
