WITH staged AS (
    SELECT
        * REPLACE (date_trunc('second', open_time) AS open_time),
        (
            epoch(date_trunc('second', close_time)) - epoch(date_trunc('second', extracted_at_utc))
        )::BIGINT AS seconds_early
    FROM staging_candles
    WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
)
SELECT
    coin_id, vs_currency, open_time, batch_id, seconds_early,
    max(batch_id) FILTER (seconds_early < 0) OVER candle AS finished_batch_id
FROM staged
WINDOW candle AS (PARTITION BY coin_id, vs_currency, open_time)
QUALIFY row_number() OVER (candle ORDER BY batch_id DESC, line_no DESC) = 1 AND seconds_early >= 0
