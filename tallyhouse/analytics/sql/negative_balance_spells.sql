SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*)::INT AS days,
       min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_date,
       max(on_date) = DATE '2018-03-31' AS ongoing
FROM (
    SELECT *, on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date)::INT AS spell
    FROM daily_balances
    WHERE on_date >= DATE '2018-01-01' AND balance_out < 0
)
GROUP BY account_rk, spell
