SELECT batch_id, line_no, if(overflows, NULL, number_of_trades)::INTEGER AS number_of_trades, overflows
FROM (
    SELECT *, coalesce(number_of_trades NOT BETWEEN -2147483648 AND 2147483647, false) AS overflows FROM staging_candles
)
