SELECT * REPLACE (
    nullif(chapter, '') AS chapter,
    nullif(ledger_account, '') AS ledger_account,
    nullif(characteristic, '') AS characteristic)
FROM f101_archive
