SELECT on_date, account_rk, sent.balance_out AS snapshot_balance, computed.balance_out AS computed_balance,
       (sent.balance_out - computed.balance_out)::DECIMAL(38, 8) AS difference,
       CASE WHEN computed.account_rk IS NULL THEN 'snapshot_only'
            WHEN sent.account_rk IS NULL THEN 'computed_only'
            WHEN difference = 0 THEN 'match'
            ELSE 'differs' END AS status
FROM ft_balance_f AS sent
FULL JOIN daily_balances AS computed USING (on_date, account_rk)
WHERE on_date IN (SELECT on_date FROM ft_balance_f WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31')
