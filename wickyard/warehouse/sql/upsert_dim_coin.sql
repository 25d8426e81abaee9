WITH incoming AS (
    SELECT coin_id AS coin_code, symbol, name
    FROM staging_candles
    WHERE COLUMNS(['coin_id', 'symbol', 'name']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT
    coin_code,
    coalesce(
        coin_id,
        (SELECT coalesce(max(coin_id), 0) FROM dim_coin) + row_number() OVER (
            PARTITION BY coin_id IS NULL ORDER BY coin_code
        )
    ) AS coin_id,
    coalesce(incoming.symbol, dim_coin.symbol) AS symbol,
    coalesce(incoming.name, dim_coin.name) AS name,
    CASE
        WHEN dim_coin.coin_id IS NULL THEN 'inserted'
        WHEN incoming.symbol <> dim_coin.symbol OR incoming.name <> dim_coin.name THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM dim_coin FULL JOIN incoming USING (coin_code)
