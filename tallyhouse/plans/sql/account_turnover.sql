SELECT * EXCLUDE (rate, rate_found) FROM fx_exact_date
