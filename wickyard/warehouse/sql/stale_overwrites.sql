WITH staged AS (
    SELECT
        * REPLACE (date_trunc('second', open_time) AS open_time),
        epoch(date_trunc('second', extracted_at_utc)) AS extracted
    FROM staging_candles
    WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
)
SELECT
    batch_id, line_no, coin_id, vs_currency, open_time,
    (
        max(extracted) OVER (candle ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - extracted
    )::BIGINT AS seconds_behind,
    row_number() OVER (candle ORDER BY batch_id DESC, line_no DESC) = 1 AS still_current
FROM staged
WINDOW candle AS (PARTITION BY coin_id, vs_currency, open_time)
QUALIFY seconds_behind > 0
