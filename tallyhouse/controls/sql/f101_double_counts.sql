SELECT ledger_account, characteristic, count(*) AS extra_versions,
       ifnull(sum(balance_in), 0) AS extra_balance_in, ifnull(sum(turn_deb), 0) AS extra_turn_deb,
       ifnull(sum(turn_cre), 0) AS extra_turn_cre, ifnull(sum(balance_out), 0) AS extra_balance_out
FROM report_versions
WHERE to_date = DATE '2018-01-31' AND NOT is_latest
GROUP BY ALL
