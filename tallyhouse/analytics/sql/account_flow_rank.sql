WITH RECURSIVE links AS MATERIALIZED (
    SELECT debet_account_rk AS payer, credit_account_rk AS payee, 1 / count(*) OVER (PARTITION BY payer) AS share
    FROM ft_posting_f
    WHERE payer <> payee
),
ranks(iteration, account_rk, score) AS (
    SELECT 0, account_rk, 1 / count(*) OVER () FROM (SELECT DISTINCT account_rk FROM posting_legs)
    UNION ALL
    SELECT iteration + 1, account_rk,
           (0.15 + 0.85 * sum(if(account_rk IN (SELECT payer FROM links), 0, score)) OVER ()) / count(*) OVER ()
           + 0.85 * ifnull(received, 0)
    FROM ranks
    LEFT JOIN (
        SELECT payee, sum(score * share) AS received FROM ranks JOIN links ON payer = account_rk GROUP BY payee
    ) ON payee = account_rk
    WHERE iteration < 20
)
SELECT account_rk, score FROM ranks WHERE iteration = 20
