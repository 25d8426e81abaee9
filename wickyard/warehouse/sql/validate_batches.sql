WITH staged AS (
    SELECT
        *, date_trunc('second', open_time) AS open_second,
        coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL
            AS loadable,
        symbol IS NOT NULL AND name IS NOT NULL AS labelled
    FROM staging_candles
), counted AS (
    SELECT
        *,
        count(DISTINCT (symbol, name)) FILTER (labelled) OVER (PARTITION BY batch_id, coin_id) AS labels,
        count(*) FILTER (loadable) OVER (PARTITION BY batch_id, coin_id, vs_currency, open_second) AS copies
    FROM staged
)
SELECT
    batch_id, count(*) AS staged_rows, count(*) FILTER (NOT loadable) AS dropped_rows,
    count(DISTINCT coin_id) FILTER (NOT labelled) AS unlabelled_coins,
    count(DISTINCT coin_id) FILTER (labels > 1) AS conflicting_coins,
    count(DISTINCT (coin_id, vs_currency, open_second)) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (loadable AND number_of_trades NOT BETWEEN -2147483648 AND 2147483647) AS overflow_rows,
    unlabelled_coins + conflicting_coins + repeated_keys + overflow_rows = 0 AS accepted
FROM counted
GROUP BY batch_id
