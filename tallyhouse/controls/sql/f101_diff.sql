SELECT from_date, to_date, ledger_account, characteristic,
       edited.balance_in_rub AS copy_balance_in_rub, archived.balance_in_rub AS original_balance_in_rub
FROM f101_import_append AS edited
JOIN f101_archive AS archived USING (from_date, to_date, ledger_account, characteristic)
WHERE copy_balance_in_rub <> original_balance_in_rub
