SELECT DISTINCT coin_id, lower(replace(coalesce(pair, upper(coin_id) || 'USDT'), 'USDT', '')) AS symbol
FROM kline_responses LEFT JOIN coin_pairs USING (coin_id)
