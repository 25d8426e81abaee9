SELECT DISTINCT coin_id, upper(coin_id[1]) || lower(coin_id[2:]) AS name FROM kline_responses
