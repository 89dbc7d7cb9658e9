WITH steps AS (
    SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee, count(*) AS transfers
    FROM ft_posting_f
    WHERE debet_amount > 0 AND payer <> payee
    GROUP BY ALL
)
SELECT one.oper_date, one.payer AS first_rk, two.payer AS second_rk, three.payer AS third_rk,
       one.transfers + two.transfers + three.transfers AS postings
FROM steps AS one
JOIN steps AS two ON two.oper_date = one.oper_date AND two.payer = one.payee
JOIN steps AS three ON three.oper_date = one.oper_date AND three.payer = two.payee AND three.payee = one.payer
WHERE one.payer < two.payer AND one.payer < three.payer
