WITH closes AS (
    SELECT coin_id, currency_code, open_time_utc, close_price::DOUBLE AS close
    FROM fact_candle JOIN dim_interval USING (interval_id) JOIN dim_currency USING (currency_id)
    WHERE interval_name = '1h' AND close_price > 0
), quotes AS (
    SELECT other.currency_code, open_time_utc, other.close / base.close AS quote
    FROM closes other JOIN closes base USING (coin_id, open_time_utc)
    WHERE base.currency_code = 'usd' AND other.currency_code <> 'usd'
)
SELECT
    currency_code, open_time_utc,
    median(quote) AS rate, count(*) AS coins, min(quote) AS lowest_rate, max(quote) AS highest_rate
FROM quotes
GROUP BY ALL
