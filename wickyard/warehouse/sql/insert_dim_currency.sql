SELECT currency_code, currency_id, false AS is_new FROM dim_currency
UNION ALL
SELECT
    vs_currency, (SELECT coalesce(max(currency_id), 0) FROM dim_currency) + row_number() OVER (ORDER BY vs_currency),
    true
FROM (
    SELECT vs_currency FROM staging_candles WHERE vs_currency IS NOT NULL EXCEPT SELECT currency_code FROM dim_currency
)
