WITH attempts AS (
    SELECT *, row_number() OVER request AS attempts, count(*) OVER (PARTITION BY run_id, coin_id) AS logged
    FROM (SELECT DISTINCT * FROM kline_responses)
    WINDOW request AS (PARTITION BY run_id, coin_id ORDER BY response_id)
), endings AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'ARRAY' THEN try(json_array_length(body)) END AS length
    FROM attempts
    WHERE http_status IS DISTINCT FROM 429 OR attempts IN (4, logged)
    QUALIFY attempts = min(attempts) OVER (PARTITION BY run_id, coin_id)
)
SELECT
    run_id, coin_id, coalesce(pair, upper(coin_id) || 'USDT') AS pair,
    attempts::INTEGER AS attempts, (2 ** (attempts - 1) - 1)::INTEGER AS backoff_seconds,
    CASE
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN length IS NULL THEN 'malformed'
        WHEN length = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome,
    CASE WHEN outcome = 'ok' THEN length::INTEGER END AS klines
FROM endings LEFT JOIN coin_pairs USING (coin_id)
