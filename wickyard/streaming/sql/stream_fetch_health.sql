WITH attempts AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, requested_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM kline_responses)
)
SELECT
    window_start, count(*) AS attempts,
    count(*) FILTER (http_status = 200) AS answered, count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status NOT IN (200, 429)) AS other_errors,
    count(DISTINCT coin_id) FILTER (http_status IS DISTINCT FROM 200) AS affected_coins
FROM attempts
GROUP BY window_start
