-- The rate of each currency on the days on which one starts.
SELECT data_actual_date AS on_date, currency_rk, reduced_cource AS quote
FROM md_exchange_rate_d
