-- Each report's account versions with the rouble figures that they bring.
WITH moved AS (
    SELECT to_date, account_rk, sum(debet_amount_rub)::DECIMAL(23, 8) AS turn_deb,
           sum(credit_amount_rub)::DECIMAL(23, 8) AS turn_cre
    FROM (SELECT DISTINCT from_date, to_date FROM placed_versions)
    JOIN account_turnover ON on_date BETWEEN from_date AND to_date
    GROUP BY ALL
)
SELECT placed.*,
       (SELECT balance_out_rub FROM daily_balances AS held
        WHERE held.account_rk = placed.account_rk AND on_date = from_date - 1) AS balance_in,
       turn_deb, turn_cre,
       (SELECT balance_out_rub FROM daily_balances AS held
        WHERE held.account_rk = placed.account_rk AND on_date = placed.to_date) AS balance_out,
       count(*) OVER account AS versions,
       data_actual_date = max(data_actual_date) OVER account AS is_latest
FROM placed_versions AS placed
LEFT JOIN moved USING (to_date, account_rk)
WINDOW account AS (PARTITION BY to_date, account_rk)
