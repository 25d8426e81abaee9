SELECT
    snapshot_id,
    strftime(epoch_ms(candle.open_time), '%Y-%m-%dT%H:%M:%SZ') AS open_time,
    strftime(epoch_ms(candle.close_time), '%Y-%m-%dT%H:%M:%SZ') AS close_time
FROM (SELECT snapshot_id, unnest(market_data) AS candle FROM (SELECT DISTINCT * FROM candle_snapshots))
