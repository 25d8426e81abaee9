WITH seeded AS (
    FROM dim_interval
    UNION ALL
    SELECT coalesce(max(interval_id), 0) + 1, '1h', 3600
    FROM dim_interval
    HAVING count(*) FILTER (interval_name = '1h') = 0
)
SELECT *, (SELECT count(*) FROM fact_candle WHERE interval_id = seeded.interval_id) AS facts
FROM seeded
