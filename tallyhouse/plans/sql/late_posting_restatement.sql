-- The first close is the corrected one, less what the late postings added since the account last started afresh.
WITH in_time AS (
    SELECT oper_date AS on_date, account_rk,
           sum(amount) FILTER (side = 'credit')::DECIMAL(23, 8) AS credited,
           sum(amount) FILTER (side = 'debet')::DECIMAL(23, 8) AS debited
    FROM posting_legs
    WHERE arrived_at < TIMESTAMP '2018-02-01 00:00:00'
    GROUP BY ALL
),
added AS (
    SELECT on_date, account_rk, balance_out, balance_out_rub,
           on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date)::INT AS stretch,
           ifnull(sign * (debet_amount - ifnull(debited, 0) - credit_amount + ifnull(credited, 0)), 0) AS late,
           ifnull(sign * (debet_amount_rub - ifnull(round(debited * rate, 8), 0)
                          - credit_amount_rub + ifnull(round(credited * rate, 8), 0)), 0) AS late_rub
    FROM account_balance_range
    JOIN account_days USING (on_date, account_rk)
    LEFT JOIN fx_exact_date USING (on_date, account_rk)
    LEFT JOIN in_time USING (on_date, account_rk)
)
SELECT on_date, account_rk,
       (balance_out - sum(late) OVER so_far)::DECIMAL(23, 8) AS old_balance_out,
       balance_out AS new_balance_out,
       (balance_out_rub - sum(late_rub) OVER so_far)::DECIMAL(23, 8) AS old_balance_out_rub,
       balance_out_rub AS new_balance_out_rub
FROM added
WINDOW so_far AS (PARTITION BY account_rk, stretch ORDER BY on_date)
QUALIFY old_balance_out <> new_balance_out OR old_balance_out_rub <> new_balance_out_rub
