WITH staged AS (
    SELECT
        * REPLACE (date_trunc('second', open_time) AS open_time, date_trunc('second', close_time) AS close_time),
        coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL AS loadable
    FROM staging_candles
), rejected AS (
    SELECT batch_id FROM staged WHERE coin_id IS NOT NULL GROUP BY batch_id, coin_id
    HAVING bool_or(symbol IS NULL OR name IS NULL) OR count(DISTINCT (symbol, name)) > 1
    UNION
    SELECT batch_id FROM staged WHERE loadable GROUP BY batch_id, coin_id, vs_currency, open_time
    HAVING count(*) > 1 OR bool_or(number_of_trades NOT BETWEEN -2147483648 AND 2147483647)
), accepted AS (
    FROM staged ANTI JOIN rejected USING (batch_id)
), labels AS (
    FROM (
        SELECT coin_id AS coin_code, symbol, name, batch_id FROM accepted
        UNION ALL SELECT coin_code, symbol, name, NULL FROM dim_coin
    )
    QUALIFY row_number() OVER (PARTITION BY coin_code ORDER BY batch_id DESC NULLS LAST) = 1
), versions AS (
    SELECT coin_code, currency_code, interval_name, fact_candle.* EXCLUDE (coin_id)
    FROM fact_candle
    JOIN dim_coin USING (coin_id)
    JOIN dim_currency USING (currency_id)
    JOIN dim_interval USING (interval_id)
    UNION ALL BY NAME
    SELECT
        coin_id AS coin_code, vs_currency AS currency_code, '1h' AS interval_name,
        open_time AS open_time_utc, close_time AS close_time_utc, * EXCLUDE (symbol, name)
    FROM accepted WHERE loadable
)
SELECT
    coin_code, currency_code, interval_name, open_time_utc, max(candle_id) OVER candle AS stored_candle_id,
    symbol, name, close_time_utc, open_price, high_price, low_price, close_price, volume, quote_asset_volume,
    number_of_trades::INTEGER AS number_of_trades
FROM versions JOIN labels USING (coin_code)
WINDOW candle AS (PARTITION BY coin_code, currency_code, interval_name, open_time_utc)
QUALIFY row_number() OVER (candle ORDER BY versions.batch_id DESC NULLS LAST) = 1
