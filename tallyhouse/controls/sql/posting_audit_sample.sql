WITH laid_out AS (
    SELECT *, 400 * sum((amount_rub * 100000000)::HUGEINT) OVER (
        PARTITION BY from_date
        ORDER BY oper_date, debet_account_rk, credit_account_rk, debet_amount, credit_amount NULLS FIRST
        ROWS UNBOUNDED PRECEDING) AS reached
    FROM valued_postings
    WHERE amount_rub > 0
),
draws AS (
    SELECT from_date, draw_no::INT AS draw_no, (2 * draw_no - 1) * (whole // 400) AS mark
    FROM (SELECT from_date, max(reached) AS whole, unnest(range(1, 201)) AS draw_no FROM laid_out GROUP BY from_date)
)
SELECT draws.from_date, draw_no, oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, amount_rub
FROM draws
ASOF JOIN laid_out ON draws.from_date = laid_out.from_date AND mark <= reached
