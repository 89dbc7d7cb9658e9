SELECT delivery, on_date, account_rk, if(row_number() OVER history = 1, 'insert', 'update') AS action,
       lag(currency_rk) OVER history AS old_currency_rk, currency_rk AS new_currency_rk,
       lag(balance_out) OVER history AS old_balance_out, balance_out AS new_balance_out
FROM (SELECT DISTINCT ON (delivery, on_date, account_rk) * FROM balance_versions ORDER BY file_id DESC, line_no DESC)
WINDOW history AS (PARTITION BY on_date, account_rk ORDER BY delivery NULLS FIRST)
QUALIFY delivery IS NOT NULL AND (
    action = 'insert'
    OR old_currency_rk IS DISTINCT FROM new_currency_rk
    OR old_balance_out IS DISTINCT FROM new_balance_out)
