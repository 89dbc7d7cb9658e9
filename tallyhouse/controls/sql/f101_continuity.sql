SELECT from_date, ledger_account, characteristic, previous_closing, opening,
       (ifnull(opening, 0) - ifnull(previous_closing, 0))::DECIMAL(38, 8) AS difference
FROM (
    SELECT to_date + 1 AS from_date, ledger_account, characteristic, balance_out_total AS previous_closing
    FROM f101_all_periods
    WHERE to_date IN (DATE '2018-01-31', DATE '2018-02-28')
)
FULL JOIN (
    SELECT from_date, ledger_account, characteristic, balance_in_total AS opening
    FROM f101_all_periods
    WHERE from_date IN (DATE '2018-02-01', DATE '2018-03-01')
) USING (from_date, ledger_account, characteristic)
WHERE difference <> 0
