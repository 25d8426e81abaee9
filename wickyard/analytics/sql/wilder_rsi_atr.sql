WITH RECURSIVE moves AS MATERIALIZED (
    SELECT
        coin_id, currency_id, interval_id, open_time_utc, row_number() OVER series AS step,
        lag(close_price) OVER series AS previous,
        greatest(close_price - previous, 0)::DOUBLE AS gain,
        greatest(previous - close_price, 0)::DOUBLE AS loss,
        greatest(high_price - low_price, abs(high_price - previous), abs(low_price - previous))::DOUBLE AS span
    FROM fact_candle
    WHERE high_price > 0 AND low_price > 0 AND close_price > 0
    WINDOW series AS (PARTITION BY coin_id, currency_id, interval_id ORDER BY open_time_utc)
), smoothed (coin_id, currency_id, interval_id, open_time_utc, step, gains, losses, atr) AS (
    SELECT coin_id, currency_id, interval_id, max(open_time_utc), max(step), avg(gain), avg(loss), avg(span)
    FROM moves WHERE step BETWEEN 2 AND 15 GROUP BY ALL HAVING count(*) = 14
    UNION ALL
    SELECT
        coin_id, currency_id, interval_id, moves.open_time_utc, moves.step,
        (13 * gains + gain) / 14, (13 * losses + loss) / 14, (13 * atr + span) / 14
    FROM moves JOIN smoothed USING (coin_id, currency_id, interval_id)
    WHERE moves.step = smoothed.step + 1
)
SELECT
    coin_id, currency_id, interval_id, open_time_utc, if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi,
    atr
FROM smoothed
