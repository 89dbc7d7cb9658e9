WITH compared AS (
    SELECT oper_date, credit_amount = debet_amount AS same_amount,
           credit_currency_rk = debet_currency_rk AS same_currency
    FROM valued_postings
),
counted AS (
    SELECT oper_date, count(*) AS postings,
           count(*) FILTER (same_amount IS NULL) AS missing_amount,
           count(same_amount) FILTER (same_currency IS NULL) AS missing_version,
           count(same_amount) FILTER (NOT same_currency) AS cross_currency,
           count(*) FILTER (same_currency AND NOT same_amount) AS unequal,
           count(*) FILTER (same_currency AND same_amount) AS balanced
    FROM compared
    GROUP BY oper_date
)
SELECT *, debet_rub - credit_rub AS imbalance_rub
FROM counted
JOIN (
    SELECT on_date AS oper_date, sum(debet_amount_rub) AS debet_rub, sum(credit_amount_rub) AS credit_rub
    FROM account_turnover
    GROUP BY on_date
) USING (oper_date)
