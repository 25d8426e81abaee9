WITH closes AS (
    FROM fact_candle JOIN dim_interval USING (interval_id) WHERE interval_name = '1h' AND close_price > 0
), hours AS (
    SELECT
        currency_id, this.open_time_utc, count(*) AS constituents,
        weighted_avg(
            this.close_price::DOUBLE / earlier.close_price::DOUBLE, earlier.quote_asset_volume::DOUBLE
        ) AS growth
    FROM closes this JOIN closes earlier USING (coin_id, currency_id)
    WHERE earlier.open_time_utc = this.open_time_utc - INTERVAL 1 HOUR AND earlier.quote_asset_volume > 0
    GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY currency_id ORDER BY open_time_utc) AS index_level
FROM hours
