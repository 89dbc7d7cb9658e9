-- Every value that a snapshot row has had: the stored one, with a null delivery, and each accepted line.
SELECT NULL::INT AS delivery, 0 AS file_id, 0 AS line_no, on_date, account_rk, currency_rk, balance_out
FROM ft_balance_f
UNION ALL
SELECT delivery, file_id, line_no, cell['on_date']::DATE, cell['account_rk']::BIGINT, cell['currency_rk']::BIGINT,
       cell['balance_out']::DECIMAL(23, 8)
FROM delivered_rows
WHERE feed = 'ft_balance_f' AND accepted
