SELECT oper_date, arrived_at, 'credit' AS side, credit_account_rk AS account_rk, debet_account_rk AS counterparty_rk,
       credit_amount AS amount
FROM ft_posting_f
UNION ALL
SELECT oper_date, arrived_at, 'debet', debet_account_rk, credit_account_rk, debet_amount
FROM ft_posting_f
