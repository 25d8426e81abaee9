SELECT run_id, strftime(min(run_at), '%Y%m%dT%H%M%SZ') AS stamp, 'market_tidy_' || stamp || '.csv' AS batch_name
FROM kline_responses
GROUP BY run_id
