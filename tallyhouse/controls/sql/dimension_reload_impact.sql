WITH new_currencies AS (
    SELECT on_date, account_rk, arg_max(currency_rk, data_actual_date) AS currency_rk
    FROM daily_sums
    JOIN load_accounts USING (account_rk)
    WHERE on_date >= data_actual_date AND on_date <= data_actual_end_date
    GROUP BY ALL
)
SELECT on_date, account_rk, rate AS old_rate, ifnull(reduced_cource, 1)::DECIMAL(14, 8) AS new_rate,
       credit_amount_rub AS old_credit_amount_rub, (credit_amount * new_rate)::DECIMAL(23, 8) AS new_credit_amount_rub,
       debet_amount_rub AS old_debet_amount_rub, (debet_amount * new_rate)::DECIMAL(23, 8) AS new_debet_amount_rub
FROM fx_exact_date
LEFT JOIN new_currencies USING (on_date, account_rk)
LEFT JOIN (SELECT *, data_actual_date AS on_date FROM load_exchange_rates) USING (on_date, currency_rk)
WHERE old_credit_amount_rub <> new_credit_amount_rub OR old_debet_amount_rub <> new_debet_amount_rub
