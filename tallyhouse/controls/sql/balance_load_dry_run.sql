SELECT * FROM load_balances
