WITH baselines AS (
    SELECT
        coin_id, currency_id, open_time_utc, volume, count(*) OVER week_before AS baseline_hours,
        list_sort(list(volume) OVER week_before) AS ordered
    FROM fact_candle JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h' AND volume >= 0
    WINDOW week_before AS (
        PARTITION BY coin_id, currency_id ORDER BY open_time_utc
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
), medians AS (
    SELECT * EXCLUDE (ordered), ordered[(baseline_hours + 1) // 2] + ordered[baseline_hours // 2 + 1] AS twice_median
    FROM baselines
)
SELECT * EXCLUDE (twice_median), twice_median::DOUBLE / 2 AS median_volume, volume::DOUBLE / median_volume AS ratio
FROM medians
WHERE baseline_hours >= 24 AND twice_median > 0 AND 2 * volume > 5 * twice_median
