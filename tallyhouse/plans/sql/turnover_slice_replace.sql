WITH reloaded AS (
    SELECT oper_date AS on_date, account_rk,
           ifnull(sum(credited), 0)::DECIMAL(23, 8) AS credited, ifnull(sum(debited), 0)::DECIMAL(23, 8) AS debited
    FROM (
        SELECT oper_date, unnest([credit_account_rk, debet_account_rk]) AS account_rk,
               unnest([credit_amount, NULL]) AS credited, unnest([NULL, debet_amount]) AS debited
        FROM load_postings
    )
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
    GROUP BY ALL
)
SELECT * FROM account_turnover WHERE on_date NOT BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
UNION ALL
SELECT on_date, account_rk, credited, (credited * ifnull(quote, 1))::DECIMAL(23, 8),
       debited, (debited * ifnull(quote, 1))::DECIMAL(23, 8)
FROM reloaded
LEFT JOIN account_days USING (on_date, account_rk)
LEFT JOIN quoted_rates USING (on_date, currency_rk)
