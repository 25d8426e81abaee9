WITH staged AS (
    SELECT
        * REPLACE (date_trunc('second', open_time) AS open_time),
        coin_id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL AS labelled,
        coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL AS loadable
    FROM staging_candles
), faults AS (
    SELECT *, 'unlabelled_coins' AS fault FROM staged WHERE coin_id IS NOT NULL AND NOT labelled
    UNION ALL
    SELECT *, 'conflicting_coins' FROM staged WHERE labelled
    QUALIFY count(DISTINCT (symbol, name)) OVER (PARTITION BY batch_id, coin_id) > 1
    UNION ALL
    SELECT *, 'repeated_keys' FROM staged WHERE loadable
    QUALIFY count(*) OVER (PARTITION BY batch_id, coin_id, vs_currency, open_time) > 1
    UNION ALL
    SELECT *, 'overflow_rows' FROM staged WHERE loadable AND number_of_trades NOT BETWEEN -2147483648 AND 2147483647
)
SELECT batch_id, line_no, fault, coin_id, vs_currency, open_time FROM faults
