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
), coins AS (
    SELECT coin_id, coin_code FROM dim_coin
    UNION ALL
    SELECT (SELECT coalesce(max(coin_id), 0) FROM dim_coin) + row_number() OVER (ORDER BY code), code
    FROM (SELECT coin_id AS code FROM accepted WHERE coin_id IS NOT NULL EXCEPT SELECT coin_code FROM dim_coin)
), currencies AS (
    FROM dim_currency
    UNION ALL
    SELECT (SELECT coalesce(max(currency_id), 0) FROM dim_currency) + row_number() OVER (ORDER BY code), code
    FROM (SELECT vs_currency AS code FROM accepted WHERE code IS NOT NULL EXCEPT SELECT currency_code FROM dim_currency)
), incoming AS (
    SELECT
        coins.coin_id, currency_id, (SELECT interval_id FROM dim_interval WHERE interval_name = '1h') AS interval_id,
        open_time AS open_time_utc, close_time AS close_time_utc,
        COLUMNS('price|volume'), number_of_trades::INTEGER AS number_of_trades, coin_code, currency_code
    FROM accepted JOIN coins ON coin_code = accepted.coin_id JOIN currencies ON currency_code = vs_currency
    WHERE loadable
    QUALIFY row_number() OVER (PARTITION BY coin_code, currency_code, open_time ORDER BY batch_id DESC) = 1
)
SELECT * EXCLUDE (coin_code, currency_code) FROM incoming
