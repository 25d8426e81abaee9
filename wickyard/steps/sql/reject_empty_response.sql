SELECT DISTINCT run_id, coin_id, response_id
FROM kline_responses
QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, coin_id)
    AND http_status = 200 AND regexp_full_match(body, '\s*\[\s*\]\s*')
