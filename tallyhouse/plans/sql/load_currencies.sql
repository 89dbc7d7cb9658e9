SELECT DISTINCT ON (currency_rk, data_actual_date) * EXCLUDE (arrival)
FROM (
    SELECT []::BIGINT[] AS arrival, currency_rk, data_actual_date, data_actual_end_date, currency_code, code_iso_char
    FROM md_currency_d
    UNION ALL
    SELECT [delivery, file_id, line_no], cell['currency_rk']::BIGINT, cell['data_actual_date']::DATE,
           cell['data_actual_end_date']::DATE, cell['currency_code'][:3], cell['code_iso_char'][:3]
    FROM delivered_rows
    WHERE feed = 'md_currency_d' AND accepted
)
ORDER BY arrival DESC
