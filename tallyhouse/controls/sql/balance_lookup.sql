SELECT on_date, account_rk, given.account_rk IS NOT NULL AS was_stored,
       given.balance_out AS balance_before, loaded.balance_out AS balance_after
FROM load_balances AS loaded
LEFT JOIN ft_balance_f AS given USING (on_date, account_rk)
WHERE account_rk = (SELECT min(account_rk) FROM ft_balance_f)
