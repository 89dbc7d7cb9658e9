SELECT account_rk, version.data_actual_date, unnest([issue FOR issue IN [
    if(NOT regexp_full_match(account_number, '[0-9]{20}'), 'bad_number', NULL),
    if(char_type NOT IN ('А', 'П'), 'bad_type', NULL),
    if(chart.ledger_account IS NULL, 'no_chart_row', NULL),
    if(currency.currency_rk IS NULL, 'no_currency_row', NULL),
    if(char_type IN ('А', 'П') AND char_type <> characteristic, 'type_mismatch', NULL),
    if(if(version.currency_code = '810', '643', version.currency_code)
       <> if(currency.currency_code = '810', '643', currency.currency_code), 'code_mismatch', NULL)
] IF issue IS NOT NULL]) AS issue
FROM md_account_d AS version
LEFT JOIN (SELECT DISTINCT ON (ledger_account) * FROM md_ledger_account_s ORDER BY start_date DESC) AS chart
    ON chart.ledger_account = try_cast(regexp_extract(account_number, '^[0-9]{5}') AS BIGINT)
LEFT JOIN (SELECT DISTINCT ON (currency_rk) * FROM md_currency_d ORDER BY data_actual_date DESC) AS currency
    ON currency.currency_rk = version.currency_rk
