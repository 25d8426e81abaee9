WITH closes AS (
    FROM fact_candle JOIN dim_interval USING (interval_id) WHERE interval_name = '1h' AND close_price > 0
), moves AS (
    SELECT coin_id, currency_id, this.open_time_utc, ln(this.close_price::DOUBLE / earlier.close_price::DOUBLE) AS own
    FROM closes this JOIN closes earlier USING (coin_id, currency_id)
    WHERE earlier.open_time_utc = this.open_time_utc - INTERVAL 1 HOUR
), paired AS (
    SELECT *, avg(own) OVER (
        PARTITION BY currency_id, open_time_utc
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS market
    FROM moves
)
SELECT
    coin_id, currency_id, count(*) AS hours,
    CASE WHEN max(market) > min(market) THEN regr_slope(own, market) END AS beta,
    CASE WHEN max(market) > min(market) AND max(own) > min(own) THEN corr(own, market) END AS correlation
FROM paired
WHERE market IS NOT NULL
GROUP BY coin_id, currency_id
HAVING count(*) >= 48
