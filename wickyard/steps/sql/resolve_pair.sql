SELECT DISTINCT coin_id, coalesce(pair, upper(coin_id) || 'USDT') AS pair
FROM kline_responses LEFT JOIN coin_pairs USING (coin_id)
