-- The balance mart from the opening day to the end of the quarter, each day from the one before.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT on_date, account_rk,
           ifnull(sign * (debet_amount - credit_amount), 0)::DECIMAL(23, 8) AS move,
           ifnull(sign * (debet_amount_rub - credit_amount_rub), 0)::DECIMAL(23, 8) AS move_rub
    FROM account_days
    LEFT JOIN account_turnover USING (on_date, account_rk)
    WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
),
chain AS (
    (
        SELECT * FROM opening_balances
        UNION ALL
        SELECT * FROM moves
        ANTI JOIN (
            SELECT on_date + 1 AS on_date, account_rk FROM moves
            UNION ALL
            SELECT on_date + 1, account_rk FROM opening_balances
        ) USING (on_date, account_rk)
    )
    UNION ALL
    SELECT moves.on_date, moves.account_rk, ifnull(balance_out, 0) + move, ifnull(balance_out_rub, 0) + move_rub
    FROM chain
    JOIN moves ON moves.account_rk = chain.account_rk AND moves.on_date = chain.on_date + 1
)
SELECT * FROM chain
