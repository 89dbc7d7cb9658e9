SELECT on_date, ifnull(turnover.size, 0) AS turnover_rows, ifnull(balances.size, 0) AS balance_rows
FROM (SELECT on_date, count(*) AS size FROM account_turnover GROUP BY on_date) AS turnover
FULL JOIN (SELECT on_date, count(*) AS size FROM daily_balances GROUP BY on_date) AS balances USING (on_date)
ORDER BY on_date
