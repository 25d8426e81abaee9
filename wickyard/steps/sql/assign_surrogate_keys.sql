SELECT coin_code, (SELECT coalesce(max(coin_id), 0) FROM dim_coin) + row_number() OVER (ORDER BY coin_code) AS coin_id
FROM (
    SELECT coin_id AS coin_code FROM staging_candles WHERE COLUMNS(['coin_id', 'symbol', 'name']) IS NOT NULL
    EXCEPT SELECT coin_code FROM dim_coin
)
