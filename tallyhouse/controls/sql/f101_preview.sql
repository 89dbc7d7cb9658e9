SELECT row_number() OVER (ORDER BY ledger_account, characteristic)::INT AS row_no, *, count(*) OVER () AS report_rows
FROM f101_report
QUALIFY row_no <= 20
