SELECT account_rk, data_actual_date, chapter, ledger_account, characteristic, currency_class,
       balance_in, turn_deb, turn_cre, balance_out, versions
FROM report_versions
WHERE to_date = DATE '2018-01-31'
