-- What the run log must say after the month's days and its report are computed.
WITH days AS (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2018-01-31', INTERVAL 1 DAY))::DATE AS on_date)
SELECT 'dm.dm_account_turnover_f' AS table_name, on_date, count(account_rk) AS rows_loaded
FROM days LEFT JOIN account_turnover USING (on_date)
GROUP BY on_date
UNION ALL
SELECT 'dm.dm_account_balance_f', on_date, count(account_rk)
FROM days LEFT JOIN daily_balances USING (on_date)
GROUP BY on_date
UNION ALL
SELECT 'dm.dm_f101_round_f', DATE '2018-02-01', count(*) FROM f101_report
