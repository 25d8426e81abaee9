SELECT batch_id, line_no, dim_coin.coin_id AS coin_key
FROM staging_candles
JOIN dim_coin ON coin_code = staging_candles.coin_id
