WITH once AS (
    SELECT * EXCLUDE (arrived_at), min(arrived_at) AS arrived_at
    FROM ft_posting_f
    WHERE credit_account_rk <> debet_account_rk
    GROUP BY ALL
)
SELECT undoing.* EXCLUDE (arrived_at), max(original.oper_date) AS original_date
FROM once AS undoing
JOIN once AS original
    ON undoing.credit_account_rk = original.debet_account_rk AND undoing.credit_amount = original.debet_amount
   AND undoing.debet_account_rk = original.credit_account_rk AND undoing.debet_amount = original.credit_amount
WHERE undoing.arrived_at > original.arrived_at AND undoing.oper_date - original.oper_date BETWEEN 0 AND 3
GROUP BY ALL
