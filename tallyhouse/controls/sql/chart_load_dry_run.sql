SELECT * FROM load_ledger_accounts
