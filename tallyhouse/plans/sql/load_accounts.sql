SELECT DISTINCT ON (data_actual_date, account_rk) * EXCLUDE (arrival)
FROM (
    SELECT []::BIGINT[] AS arrival, data_actual_date, data_actual_end_date, account_rk, account_number, char_type,
           currency_rk, currency_code
    FROM md_account_d
    UNION ALL
    SELECT [delivery, file_id, line_no], cell['data_actual_date']::DATE, cell['data_actual_end_date']::DATE,
           cell['account_rk']::BIGINT, cell['account_number'], cell['char_type'], cell['currency_rk']::BIGINT,
           cell['currency_code']
    FROM delivered_rows
    WHERE feed = 'md_account_d' AND accepted
)
ORDER BY arrival DESC
