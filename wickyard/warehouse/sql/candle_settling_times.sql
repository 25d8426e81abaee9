WITH finished AS (
    SELECT
        coin_id, vs_currency,
        date_trunc('second', open_time) AS opened,
        epoch(date_trunc('second', close_time)) AS closed,
        epoch(date_trunc('second', extracted_at_utc)) AS extracted,
        (open_price, high_price, low_price, close_price, volume, quote_asset_volume, number_of_trades) AS measures
    FROM staging_candles
    WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time']) IS NOT NULL AND extracted > closed
), versions AS (
    SELECT coin_id, vs_currency, opened, max(extracted) AS seen, ceil((seen - closed) / 3600)::BIGINT AS hours
    FROM finished
    GROUP BY coin_id, vs_currency, opened, closed, measures
), candles AS (
    SELECT coin_id, coalesce(list(hours ORDER BY seen DESC, hours)[2], 0) AS hours_after_close
    FROM versions
    GROUP BY coin_id, vs_currency, opened
)
SELECT hours_after_close, count(*) AS candles, count(DISTINCT coin_id) AS coins
FROM candles
GROUP BY hours_after_close
