WITH sent AS (
    SELECT []::BIGINT[] AS arrival, chapter, chapter_name, section_number, section_name, subsection_name,
           ledger1_account, ledger1_account_name, ledger_account, ledger_account_name, characteristic,
           start_date, end_date
    FROM md_ledger_account_s
    UNION ALL
    SELECT [delivery, file_id, line_no], cell['chapter'], cell['chapter_name'], cell['section_number']::INT,
           cell['section_name'], cell['subsection_name'], cell['ledger1_account']::INT, cell['ledger1_account_name'],
           cell['ledger_account']::BIGINT, cell['ledger_account_name'], cell['characteristic'],
           cell['start_date']::DATE, cell['end_date']::DATE
    FROM delivered_rows
    WHERE feed = 'md_ledger_account_s' AND accepted
)
SELECT oldest.* EXCLUDE (arrival) REPLACE (
    newest.chapter AS chapter, newest.ledger_account_name AS ledger_account_name, newest.end_date AS end_date)
FROM (SELECT DISTINCT ON (ledger_account, start_date) * FROM sent ORDER BY arrival) AS oldest
JOIN (SELECT DISTINCT ON (ledger_account, start_date) * FROM sent ORDER BY arrival DESC) AS newest
    USING (ledger_account, start_date)
