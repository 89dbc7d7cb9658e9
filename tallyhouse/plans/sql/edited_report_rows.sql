-- The rows of the accepted report files.
SELECT file_id, from_date::DATE AS from_date, to_date::DATE AS to_date, chapter, ledger_account, characteristic,
       COLUMNS('_(rub|val|total)$')::DECIMAL(23, 8)
FROM (
    PIVOT (
        SELECT file_id, line_no, unnest(map_keys(cell)) AS name, unnest(map_values(cell)) AS content
        FROM delivered_rows
        WHERE feed = 'report' AND accepted
    ) ON name IN (
        'from_date', 'to_date', 'chapter', 'ledger_account', 'characteristic',
        'balance_in_rub', 'balance_in_val', 'balance_in_total', 'turn_deb_rub', 'turn_deb_val', 'turn_deb_total',
        'turn_cre_rub', 'turn_cre_val', 'turn_cre_total', 'balance_out_rub', 'balance_out_val', 'balance_out_total'
    ) USING any_value(content)
)
