WITH entries AS (
    SELECT
        snapshot_id, vs_currency, unnest(market_data, recursive := true),
        generate_subscripts(market_data, 1) AS position
    FROM (SELECT DISTINCT * FROM candle_snapshots)
), versions AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY coin_id, vs_currency, open_time ORDER BY snapshot_id DESC, position DESC
        ) = 1 AS kept
    FROM entries
    WHERE coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL
)
SELECT
    coin_id, vs_currency, epoch_ms(open_time)::DATE AS day,
    list(open_time ORDER BY open_time) FILTER (kept) AS open_times,
    list(close_price ORDER BY open_time) FILTER (kept) AS close_prices,
    list(volume ORDER BY open_time) FILTER (kept) AS volumes,
    count(DISTINCT snapshot_id) AS source_snapshots,
    count(*) FILTER (NOT kept) AS superseded
FROM versions
GROUP BY ALL
