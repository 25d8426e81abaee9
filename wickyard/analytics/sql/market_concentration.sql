WITH coins AS (
    SELECT currency_id, open_time_utc::DATE AS day, coin_id, sum(quote_asset_volume) AS turnover
    FROM fact_candle JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h' AND quote_asset_volume > 0
    GROUP BY ALL
), ranked AS (
    SELECT
        *, row_number() OVER by_size AS place, sum(turnover) OVER by_size AS reached,
        sum(turnover) OVER (PARTITION BY currency_id, day) AS total, turnover::DOUBLE / total::DOUBLE AS share
    FROM coins
    WINDOW by_size AS (PARTITION BY currency_id, day ORDER BY turnover DESC, coin_id)
)
SELECT
    currency_id, day, count(*) AS coins, arg_min(coin_id, place) AS top_coin_id, max(share) AS top_share,
    sum(share * share) AS herfindahl, min(place) FILTER (reached * 10 >= total * 9) AS coins_for_90_percent
FROM ranked
GROUP BY ALL
