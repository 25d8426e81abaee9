SELECT batch_id, line_no, currency_id FROM staging_candles JOIN dim_currency ON currency_code = vs_currency
