WITH legacy AS (
    FROM legacy_candles
    WHERE COLUMNS(['coin_id', 'currency_id', 'interval_id', 'open_time_utc']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, currency_id, interval_id, open_time_utc ORDER BY candle_id DESC
    ) = 1
), candles AS (
    SELECT
        coin_id, currency_id, interval_id, open_time_utc, list(side ORDER BY side) AS sides,
        count(DISTINCT (
            close_time_utc, open_price, high_price, low_price, close_price, volume, quote_asset_volume, number_of_trades
        )) AS contents
    FROM (SELECT *, 'legacy' AS side FROM legacy UNION ALL SELECT *, 'current' FROM fact_candle)
    GROUP BY ALL
)
SELECT
    coin_id, currency_id, interval_id,
    count(*) FILTER (sides = ['legacy']) AS only_legacy, count(*) FILTER (sides = ['current']) AS only_current,
    count(*) FILTER (len(sides) = 2 AND contents = 1) AS same, count(*) FILTER (contents = 2) AS different,
    min(open_time_utc) FILTER (contents = 2) AS first_difference
FROM candles
GROUP BY ALL
