WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_rk ORDER BY oper_date, arrived_at, side, counterparty_rk, amount NULLS FIRST) AS line_no
    FROM posting_legs
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
)
SELECT leg.account_rk, line_no, oper_date, side, counterparty_rk, amount,
       (ifnull(eve.balance_out, 0) + sign * sum(ifnull(if(side = 'debet', amount, -amount), 0)) OVER (
           PARTITION BY leg.account_rk, oper_date ORDER BY line_no))::DECIMAL(23, 8) AS balance_after
FROM numbered AS leg
LEFT JOIN account_days AS today ON today.account_rk = leg.account_rk AND today.on_date = oper_date
LEFT JOIN daily_balances AS eve ON eve.account_rk = leg.account_rk AND eve.on_date = oper_date - 1
