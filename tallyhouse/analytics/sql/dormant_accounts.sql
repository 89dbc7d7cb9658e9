SELECT account_rk, account_number,
       (SELECT max(oper_date) FROM posting_legs AS leg
        WHERE leg.account_rk = held.account_rk AND oper_date < DATE '2018-01-31') AS last_posting_date,
       balance_out, balance_out_rub
FROM daily_balances AS held
JOIN account_days USING (on_date, account_rk)
WHERE on_date = DATE '2018-03-31' AND account_rk NOT IN (
    SELECT account_rk FROM posting_legs WHERE oper_date BETWEEN DATE '2018-01-31' AND DATE '2018-03-31')
