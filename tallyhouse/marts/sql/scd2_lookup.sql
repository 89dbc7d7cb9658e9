SELECT posting.* EXCLUDE (arrived_at),
       payee.account_number AS credit_account_number, payee.char_type AS credit_char_type,
       payee.currency_code AS credit_currency_code,
       payer.account_number AS debet_account_number, payer.char_type AS debet_char_type,
       payer.currency_code AS debet_currency_code
FROM ft_posting_f AS posting
LEFT JOIN account_days AS payee ON payee.account_rk = credit_account_rk AND payee.on_date = oper_date
LEFT JOIN account_days AS payer ON payer.account_rk = debet_account_rk AND payer.on_date = oper_date
