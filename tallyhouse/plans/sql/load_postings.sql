WITH last_accepted AS (
    SELECT max(delivery) AS delivery
    FROM split_lines
    WHERE feed = 'ft_posting_f' AND delivery NOT IN (SELECT delivery FROM line_faults WHERE feed = 'ft_posting_f')
)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
FROM ft_posting_f
WHERE (SELECT delivery FROM last_accepted) IS NULL
UNION ALL
SELECT cell['oper_date']::DATE, cell['credit_account_rk']::BIGINT, cell['debet_account_rk']::BIGINT,
       cell['credit_amount']::DECIMAL(23, 8), cell['debet_amount']::DECIMAL(23, 8)
FROM delivered_rows
WHERE feed = 'ft_posting_f' AND delivery = (SELECT delivery FROM last_accepted)
