WITH entries AS (
    SELECT
        snapshot_id, vs_currency, unnest(market_data, recursive := true),
        generate_subscripts(market_data, 1) AS position
    FROM (SELECT DISTINCT * FROM candle_snapshots)
), quarantined AS (
    SELECT snapshot_id FROM entries
    WHERE coin_id IS NOT NULL AND (symbol IS NULL OR name IS NULL)
        OR greatest(
            abs(open_price), abs(high_price), abs(low_price), abs(close_price), abs(volume), abs(quote_asset_volume)
        ) >= 1e20
        OR number_of_trades NOT BETWEEN -2147483648 AND 2147483647
), accepted AS (
    FROM entries ANTI JOIN quarantined USING (snapshot_id)
), labels AS (
    SELECT coin_code, symbol, name
    FROM (
        SELECT coin_id AS coin_code, symbol, name, snapshot_id, position FROM accepted
        UNION ALL SELECT coin_code, symbol, name, NULL, NULL FROM dim_coin
    )
    QUALIFY row_number() OVER (PARTITION BY coin_code ORDER BY snapshot_id DESC NULLS LAST, position DESC) = 1
), versions AS (
    SELECT
        coin_code, currency_code, interval_name, open_time_utc, close_time_utc, candle_id,
        COLUMNS('price|volume')::DOUBLE, number_of_trades
    FROM fact_candle
    JOIN dim_coin USING (coin_id)
    JOIN dim_currency USING (currency_id)
    JOIN dim_interval USING (interval_id)
    UNION ALL BY NAME
    SELECT
        coin_id AS coin_code, vs_currency AS currency_code, '1h' AS interval_name,
        date_trunc('second', epoch_ms(open_time)) AS open_time_utc,
        date_trunc('second', epoch_ms(close_time)) AS close_time_utc,
        COLUMNS('price|volume'), number_of_trades, snapshot_id, position
    FROM accepted
    WHERE COLUMNS(['coin_id', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
)
SELECT
    coin_code, currency_code, interval_name, open_time_utc, max(candle_id) OVER candle AS stored_candle_id,
    symbol, name, close_time_utc, open_price, high_price, low_price, close_price, volume, quote_asset_volume,
    number_of_trades::INTEGER AS number_of_trades
FROM versions JOIN labels USING (coin_code)
WINDOW candle AS (PARTITION BY coin_code, currency_code, interval_name, open_time_utc)
QUALIFY row_number() OVER (candle ORDER BY snapshot_id DESC NULLS LAST, position DESC) = 1
