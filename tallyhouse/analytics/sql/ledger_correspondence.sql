SELECT from_date, debet_ledger_account, credit_ledger_account, count(*) AS postings,
       ifnull(sum(amount_rub), 0) AS amount_rub
FROM valued_postings
GROUP BY ALL
