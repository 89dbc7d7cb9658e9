SELECT DISTINCT ON (data_actual_date, currency_rk) * EXCLUDE (arrival)
FROM (
    SELECT []::BIGINT[] AS arrival, data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num
    FROM md_exchange_rate_d
    UNION ALL
    SELECT [delivery, file_id, line_no], cell['data_actual_date']::DATE, cell['data_actual_end_date']::DATE,
           cell['currency_rk']::BIGINT, cell['reduced_cource']::DECIMAL(14, 8), cell['code_iso_num']
    FROM delivered_rows
    WHERE feed = 'md_exchange_rate_d' AND accepted
)
ORDER BY arrival DESC
