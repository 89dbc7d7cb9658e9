SELECT date_trunc('month', on_date)::DATE AS from_date, account_rk, count(*)::INT AS days,
       sum(balance_out)::DOUBLE / count(*) AS average_balance,
       sum(balance_out_rub)::DOUBLE / count(*) AS average_balance_rub,
       min(balance_out) AS lowest_balance, max(balance_out) AS highest_balance
FROM daily_balances
WHERE on_date >= DATE '2018-01-01'
GROUP BY ALL
