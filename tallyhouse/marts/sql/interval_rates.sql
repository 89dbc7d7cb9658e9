-- The rate in force for each currency on every day with a posting.
SELECT DISTINCT ON (oper_date, currency_rk) oper_date AS on_date, currency_rk, reduced_cource AS quote
FROM (SELECT DISTINCT oper_date FROM ft_posting_f)
JOIN md_exchange_rate_d ON oper_date >= data_actual_date AND (oper_date > data_actual_end_date) IS NOT TRUE
ORDER BY data_actual_date DESC
