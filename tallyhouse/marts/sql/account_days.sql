-- Each account's version in force, on every day of the books and every day with a posting.
WITH days AS (
    SELECT oper_date AS on_date FROM ft_posting_f
    UNION
    SELECT unnest(generate_series(DATE '2017-12-31', DATE '2018-03-31', INTERVAL 1 DAY))::DATE
)
SELECT DISTINCT ON (on_date, account_rk)
       on_date, account_rk, account_number, char_type, currency_rk, currency_code,
       rpad(account_number[:5], 5, ' ') AS ledger_account,
       (char_type = 'А')::INT - (char_type = 'П')::INT AS sign
FROM days
JOIN md_account_d ON on_date >= data_actual_date AND on_date <= data_actual_end_date
ORDER BY data_actual_date DESC
