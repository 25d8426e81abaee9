SELECT batch_id, line_no, opens.time_id AS open_time_id, closes.time_id AS close_time_id
FROM staging_candles
JOIN dim_time opens ON opens.ts_utc = date_trunc('second', open_time)
JOIN dim_time closes ON closes.ts_utc = date_trunc('second', close_time)
