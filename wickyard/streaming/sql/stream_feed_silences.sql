WITH signals AS (
    SELECT DISTINCT coin_id, vs_currency, received_at AS silent_from
    FROM candle_snapshots
    WHERE coin_id IS NOT NULL AND vs_currency IS NOT NULL AND len(market_data) > 0
), pauses AS (
    SELECT
        *, lead(silent_from) OVER (PARTITION BY coin_id, vs_currency ORDER BY silent_from) AS resumed_at,
        epoch_us(
            coalesce(resumed_at, (SELECT max(received_at) FROM candle_snapshots))
        ) - epoch_us(silent_from) AS micros
    FROM signals
)
SELECT * EXCLUDE (micros), micros // 1_000_000 AS silent_seconds
FROM pauses
WHERE micros > 86_400_000_000
