WITH RECURSIVE closes AS (
    FROM fact_candle JOIN dim_interval USING (interval_id)
    WHERE interval_name = '1h' AND close_price > 0 AND open_time_utc = date_trunc('hour', open_time_utc)
), moves AS (
    SELECT
        coin_id, currency_id, this.open_time_utc, date_trunc('week', this.open_time_utc) AS week,
        ln(this.close_price::DOUBLE / earlier.close_price::DOUBLE) AS log_return
    FROM closes this JOIN closes earlier USING (coin_id, currency_id)
    WHERE earlier.open_time_utc = this.open_time_utc - INTERVAL 1 HOUR
), grid AS (
    SELECT coin_id, currency_id, week, week + to_hours(unnest(range(168))) AS open_time_utc
    FROM moves GROUP BY coin_id, currency_id, week HAVING count(*) >= 72
), vectors AS (
    SELECT coin_id, currency_id, week::DATE AS week_start, open_time_utc, coalesce(log_return, 0) AS value
    FROM grid LEFT JOIN moves USING (coin_id, currency_id, week, open_time_utc)
    QUALIFY count(DISTINCT value) OVER (PARTITION BY coin_id, currency_id, week) > 1
), links AS MATERIALIZED (
    SELECT currency_id, week_start, one.coin_id, other.coin_id AS linked
    FROM vectors one JOIN vectors other USING (currency_id, week_start, open_time_utc)
    GROUP BY ALL
    HAVING corr(one.value, other.value) >= 0.7
), reachable AS (
    FROM links
    UNION
    SELECT currency_id, week_start, reachable.coin_id, links.linked
    FROM reachable JOIN links USING (currency_id, week_start)
    WHERE links.coin_id = reachable.linked
)
SELECT currency_id, week_start, coin_id, min(linked) AS group_coin_id, count(*) AS group_size
FROM reachable
GROUP BY ALL
