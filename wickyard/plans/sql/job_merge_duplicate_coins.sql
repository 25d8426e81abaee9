WITH coins AS (
    SELECT coin_id, min(coin_id) OVER spelling AS survivor_id, arg_min(coin_code, coin_id) OVER spelling AS coin_code
    FROM dim_coin
    WINDOW spelling AS (PARTITION BY lower(trim(dim_coin.coin_code, ' ')))
)
SELECT
    candle_id, survivor_id AS coin_id, coin_code, nullif(coins.coin_id, survivor_id) AS former_coin_id,
    fact_candle.* EXCLUDE (candle_id, coin_id)
FROM fact_candle JOIN coins USING (coin_id)
QUALIFY row_number() OVER (PARTITION BY survivor_id, currency_id, interval_id, open_time_utc ORDER BY candle_id DESC) = 1
