WITH entries AS (
    SELECT
        snapshot_id, vs_currency, unnest(market_data, recursive := true),
        generate_subscripts(market_data, 1) AS position
    FROM (SELECT DISTINCT * FROM candle_snapshots)
), usable AS (
    SELECT
        * EXCLUDE (coin_id, symbol, name), coin_id AS coin_code,
        date_trunc('second', epoch_ms(open_time)) AS open_time_utc,
        date_trunc('second', epoch_ms(close_time)) AS close_time_utc,
        first(symbol) OVER coin AS symbol, first(name) OVER coin AS name
    FROM entries
    WHERE COLUMNS(['coin_id', 'symbol', 'name', 'vs_currency', 'open_time', 'close_time']) IS NOT NULL
        AND coalesce(abs(COLUMNS('price|volume')) < 1e20, true)
        AND coalesce(number_of_trades BETWEEN -2147483648 AND 2147483647, true)
    WINDOW coin AS (PARTITION BY coin_id ORDER BY snapshot_id DESC, position DESC)
), facts AS (
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY coin_code, vs_currency, open_time_utc ORDER BY snapshot_id DESC, position DESC
    ) = 1
)
SELECT
    row_number() OVER (ORDER BY open_time_utc, coin_code, vs_currency) AS candle_id,
    dense_rank() OVER (ORDER BY coin_code) AS coin_id,
    coin_code, symbol, name, vs_currency AS currency_code, open_time_utc, close_time_utc,
    open_time_utc::DATE AS date, hour(open_time_utc)::INTEGER AS hour,
    dayofweek(open_time_utc)::INTEGER AS day_of_week, weekofyear(open_time_utc)::INTEGER AS week_of_year,
    open_price, high_price, low_price, close_price, volume, quote_asset_volume,
    number_of_trades::INTEGER AS number_of_trades
FROM facts
