WITH observations AS (
    SELECT coin_id AS coin_code, symbol, name, batch_id, line_no
    FROM staging_candles WHERE COLUMNS(['coin_id', 'symbol', 'name']) IS NOT NULL
    UNION ALL SELECT coin_code, symbol, name, NULL, NULL FROM dim_coin
), starts AS (
    FROM observations
    WINDOW coin AS (PARTITION BY coin_code ORDER BY batch_id NULLS FIRST, line_no)
    QUALIFY symbol IS DISTINCT FROM lag(symbol) OVER coin OR name IS DISTINCT FROM lag(name) OVER coin
)
SELECT
    coin_code, (row_number() OVER in_order)::INTEGER AS version, symbol, name,
    batch_id AS from_batch_id, lead(batch_id) OVER in_order AS to_batch_id
FROM starts
WINDOW in_order AS (PARTITION BY coin_code ORDER BY batch_id NULLS FIRST, line_no)
