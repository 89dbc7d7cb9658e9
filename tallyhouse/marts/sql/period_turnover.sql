SELECT date_trunc('month', on_date)::DATE AS from_date, last_day(on_date) AS to_date, account_rk,
       sum(debet_amount_rub)::DECIMAL(23, 8) AS turn_deb, sum(credit_amount_rub)::DECIMAL(23, 8) AS turn_cre,
       count(*)::INT AS active_days
FROM account_turnover
GROUP BY ALL
