WITH sides AS (
    SELECT on_date, currency_rk, count(*) AS accounts,
           ifnull(sum(balance_out) FILTER (char_type = 'А'), 0) AS assets,
           ifnull(sum(balance_out) FILTER (char_type = 'П'), 0) AS liabilities
    FROM daily_balances
    JOIN account_days USING (on_date, account_rk)
    WHERE on_date >= DATE '2018-01-01'
    GROUP BY ALL
)
SELECT on_date, currency_rk, (
           SELECT first(code_iso_char ORDER BY data_actual_date DESC) FROM md_currency_d AS currency
           WHERE currency.currency_rk = sides.currency_rk
             AND data_actual_date <= on_date AND (data_actual_end_date < on_date) IS NOT TRUE
       ) AS code_iso_char,
       accounts, assets, liabilities, assets - liabilities AS net_position
FROM sides
