WITH coins AS (
    SELECT extracted_at_utc::DATE AS day, coin_id, count(*) AS estimated_rows
    FROM staging_candles
    WHERE coin_id IS NOT NULL AND extracted_at_utc IS NOT NULL
    GROUP BY ALL
)
SELECT day, coin_id, (sum(estimated_rows) OVER (PARTITION BY day))::BIGINT AS day_rows, estimated_rows
FROM coins
QUALIFY estimated_rows * 100 >= day_rows
