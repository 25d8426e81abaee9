WITH closes AS (
    SELECT
        coin_id, currency_id, interval_id, open_time_utc, close_price,
        max(close_price) OVER (PARTITION BY coin_id, currency_id, interval_id ORDER BY open_time_utc) AS peak,
        1 - close_price::DOUBLE / peak::DOUBLE AS drawdown
    FROM fact_candle
    WHERE close_price > 0
), troughs AS (
    FROM closes
    WHERE close_price < peak
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, currency_id, interval_id ORDER BY round(drawdown, 12) DESC, open_time_utc
    ) = 1
)
SELECT
    coin_id, currency_id, interval_id, coalesce(troughs.drawdown, 0) AS max_drawdown,
    min(closes.open_time_utc) FILTER (closes.close_price = troughs.peak) AS peak_time, troughs.peak AS peak_price,
    troughs.open_time_utc AS trough_time, troughs.close_price AS trough_price,
    min(closes.open_time_utc) FILTER (
        closes.open_time_utc > troughs.open_time_utc AND closes.close_price >= troughs.peak
    ) AS recovery_time
FROM closes LEFT JOIN troughs USING (coin_id, currency_id, interval_id)
GROUP BY ALL
