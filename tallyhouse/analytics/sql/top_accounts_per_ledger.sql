WITH volumes AS (
    SELECT date_trunc('month', on_date)::DATE AS from_date, ledger_account, account_rk,
           sum(debet_amount_rub) + sum(credit_amount_rub) AS volume_rub
    FROM account_turnover
    JOIN account_days USING (on_date, account_rk)
    GROUP BY ALL
)
SELECT from_date, ledger_account, row_number() OVER (ledger ORDER BY volume_rub DESC, account_rk)::INT AS row_no,
       account_rk, volume_rub, volume_rub::DOUBLE / nullif(sum(volume_rub) OVER ledger, 0)::DOUBLE AS share
FROM volumes
WINDOW ledger AS (PARTITION BY from_date, ledger_account)
QUALIFY row_no <= 5
