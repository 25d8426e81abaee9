WITH steps AS (
    SELECT
        *, lag(open_time_utc) OVER (PARTITION BY coin_id, currency_id, interval_id ORDER BY open_time_utc)
            + to_seconds(interval_seconds) AS gap_start
    FROM fact_candle JOIN dim_interval USING (interval_id)
    WHERE interval_seconds > 0
)
SELECT
    coin_id, currency_id, interval_id, gap_start, open_time_utc AS resumes_at,
    ceil((epoch(open_time_utc) - epoch(gap_start)) / interval_seconds)::BIGINT AS missing_candles
FROM steps
WHERE open_time_utc > gap_start
