WITH hours AS (
    SELECT *, date_trunc('second', open_time) AS opened
    FROM staging_candles
    WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, opened ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT
    coin_id, vs_currency, opened::DATE AS day, count(*) AS hours,
    arg_min(open_price, opened) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, opened) AS close_price, sum(volume) AS volume,
    sum(number_of_trades)::BIGINT AS number_of_trades
FROM hours
GROUP BY ALL
