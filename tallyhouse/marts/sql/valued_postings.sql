-- Each posting with its debit leg in roubles and the ledger accounts of both legs.
SELECT posting.*, date_trunc('month', oper_date)::DATE AS from_date,
       payer.currency_rk AS debet_currency_rk, payee.currency_rk AS credit_currency_rk,
       payer.ledger_account AS debet_ledger_account, payee.ledger_account AS credit_ledger_account,
       (debet_amount * ifnull(quote, 1))::DECIMAL(38, 8) AS amount_rub
FROM ft_posting_f AS posting
LEFT JOIN account_days AS payer ON payer.account_rk = debet_account_rk AND payer.on_date = oper_date
LEFT JOIN account_days AS payee ON payee.account_rk = credit_account_rk AND payee.on_date = oper_date
LEFT JOIN quoted_rates AS rates ON rates.currency_rk = payer.currency_rk AND rates.on_date = oper_date
