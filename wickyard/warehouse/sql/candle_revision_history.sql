WITH staged AS (
    SELECT * REPLACE (date_trunc('second', open_time) AS open_time, date_trunc('second', close_time) AS close_time)
    FROM staging_candles
    WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
), marked AS (
    SELECT
        *,
        (
            close_time, open_price, high_price, low_price, close_price, volume, quote_asset_volume, number_of_trades
        ) AS content,
        content IS DISTINCT FROM lag(content) OVER (
            PARTITION BY coin_id, vs_currency, open_time ORDER BY batch_id, line_no
        ) AS starts
    FROM staged
), numbered AS (
    SELECT
        *,
        count_if(starts) OVER (
            PARTITION BY coin_id, vs_currency, open_time ORDER BY batch_id, line_no
        )::INTEGER AS version
    FROM marked
), versions AS (
    SELECT
        coin_id, vs_currency, open_time, version, min(batch_id) AS from_batch_id, count(*) AS deliveries,
        close_time, open_price, high_price, low_price, close_price, volume, quote_asset_volume, number_of_trades
    FROM numbered
    GROUP BY ALL
)
SELECT
    coin_id, vs_currency, open_time, version, from_batch_id,
    lead(from_batch_id) OVER (PARTITION BY coin_id, vs_currency, open_time ORDER BY version) AS to_batch_id,
    * EXCLUDE (coin_id, vs_currency, open_time, version, from_batch_id)
FROM versions
