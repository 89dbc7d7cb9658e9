-- The month's balances over the turnover of the reloaded postings, as a running sum per unbroken stretch of days.
WITH days AS (
    SELECT on_date, account_rk,
           on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date)::INT AS stretch,
           ifnull(sign * (debet_amount - credit_amount), 0) + ifnull(balance_out, 0) AS move,
           ifnull(sign * (debet_amount_rub - credit_amount_rub), 0) + ifnull(balance_out_rub, 0) AS move_rub
    FROM account_days
    LEFT JOIN turnover_slice_replace USING (on_date, account_rk)
    LEFT JOIN (SELECT * REPLACE (on_date + 1 AS on_date) FROM opening_balances) USING (on_date, account_rk)
    WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
)
SELECT on_date, account_rk, (sum(move) OVER so_far)::DECIMAL(23, 8) AS balance_out,
       (sum(move_rub) OVER so_far)::DECIMAL(23, 8) AS balance_out_rub
FROM days
WINDOW so_far AS (PARTITION BY account_rk, stretch ORDER BY on_date)
