WITH RECURSIVE labels AS (
    SELECT coin_code, lower(trim(coin_code, ' ')) AS spelling, nullif(lower(trim(symbol, ' ')), '') AS symbol
    FROM (
        SELECT coin_code, symbol FROM dim_coin
        UNION
        SELECT coin_id, symbol FROM staging_candles WHERE coin_id IS NOT NULL
    )
), links AS (
    SELECT DISTINCT one.coin_code, other.coin_code AS linked
    FROM labels one JOIN labels other ON one.spelling = other.spelling OR one.symbol = other.symbol
), reachable AS (
    FROM links
    UNION SELECT reachable.coin_code, links.linked FROM reachable JOIN links ON links.coin_code = reachable.linked
)
SELECT coin_code, min(linked) AS group_code, count(*) AS group_size
FROM reachable
GROUP BY coin_code
