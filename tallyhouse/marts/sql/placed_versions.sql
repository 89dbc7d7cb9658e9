-- The account versions that each report takes in, with their chart rows.
WITH periods(from_date, to_date) AS (
    VALUES (DATE '2018-01-01', DATE '2018-01-31'), (DATE '2018-01-01', DATE '2018-02-14'),
           (DATE '2018-02-01', DATE '2018-02-28'), (DATE '2018-03-01', DATE '2018-03-31')
)
SELECT DISTINCT ON (to_date, account_rk, data_actual_date)
       from_date, to_date, account_rk, data_actual_date, rpad(account_number[:5], 5, ' ') AS ledger_account,
       chapter, section_number, ledger1_account, ledger_account_name, char_type AS characteristic,
       if(currency_code IN ('810', '643'), 'rub', 'val') AS currency_class
FROM periods
JOIN md_account_d ON data_actual_date <= to_date AND data_actual_end_date >= from_date
LEFT JOIN (
    SELECT * FROM periods JOIN md_ledger_account_s ON start_date <= from_date AND (end_date < from_date) IS NOT TRUE
) AS chart(chart_from, chart_to)
    ON chart_to = to_date AND chart.ledger_account = try_cast(regexp_extract(account_number, '^[0-9]{5}') AS BIGINT)
ORDER BY start_date DESC
