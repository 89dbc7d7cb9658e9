-- A breadth-first search over every pair of an account and a day on which money can reach it.
WITH RECURSIVE transfers AS MATERIALIZED (
    SELECT DISTINCT debet_account_rk AS payer, credit_account_rk AS payee, oper_date
    FROM ft_posting_f
    WHERE debet_amount > 0
),
sources AS (SELECT payer FROM transfers EXCEPT SELECT account_rk FROM md_account_d),
arrivals(account_rk, day, steps) USING KEY (account_rk, day) AS (
    SELECT DISTINCT payee, oper_date, 1 FROM transfers SEMI JOIN sources USING (payer)
    UNION ALL
    SELECT DISTINCT payee, oper_date, steps + 1
    FROM arrivals
    JOIN transfers ON payer = account_rk AND oper_date >= day
    ANTI JOIN recurring.arrivals AS known ON known.account_rk = payee AND known.day = oper_date
)
SELECT account_rk, min(day) AS first_date, min(steps) AS min_steps
FROM arrivals
WHERE account_rk NOT IN (SELECT payer FROM sources)
GROUP BY account_rk
