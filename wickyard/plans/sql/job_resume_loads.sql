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
), versions AS (
    SELECT
        batch_id, coin_id, vs_currency, open_time,
        (
            close_time, open_price, high_price, low_price, close_price, volume, quote_asset_volume, number_of_trades
        ) AS content
    FROM staged ANTI JOIN rejected USING (batch_id) WHERE loadable
    UNION ALL
    SELECT
        NULL, coin_code, currency_code, open_time_utc,
        (
            close_time_utc, open_price, high_price, low_price, close_price, volume, quote_asset_volume,
            number_of_trades::BIGINT
        )
    FROM fact_candle
    JOIN dim_coin USING (coin_id)
    JOIN dim_currency USING (currency_id)
    JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h'
), effects AS (
    SELECT
        batch_id,
        CASE
            WHEN row_number() OVER candle = 1 THEN 'inserted'
            WHEN content IS DISTINCT FROM lag(content) OVER candle THEN 'updated'
            ELSE 'unchanged'
        END AS effect
    FROM versions
    WINDOW candle AS (PARTITION BY coin_id, vs_currency, open_time ORDER BY batch_id NULLS FIRST)
)
SELECT
    batch_id, CASE WHEN batch_id IN (FROM rejected) THEN 'rejected' ELSE 'loaded' END AS status,
    count(*) FILTER (effect = 'inserted') AS inserted,
    count(*) FILTER (effect = 'updated') AS updated,
    count(*) FILTER (effect = 'unchanged') AS unchanged
FROM (SELECT DISTINCT batch_id FROM staged) LEFT JOIN effects USING (batch_id)
GROUP BY batch_id
