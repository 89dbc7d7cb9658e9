SELECT oper_date AS on_date, account_rk, count(*) AS legs,
       ifnull(sum(amount) FILTER (side = 'credit'), 0)::DECIMAL(23, 8) AS credit_amount,
       ifnull(sum(amount) FILTER (side = 'debet'), 0)::DECIMAL(23, 8) AS debet_amount
FROM posting_legs
GROUP BY ALL
