WITH placed AS (
    SELECT *, unnest(['total', 'chapter', 'section', 'first_order']) AS level, unnest([0, 1, 2, 3]) AS depth
    FROM f101_report
    JOIN (SELECT DISTINCT ledger_account, section_number FROM ledger_classification) USING (ledger_account)
)
SELECT level, characteristic, if(depth >= 1, chapter, NULL) AS chapter,
       if(depth >= 2, section_number, NULL) AS section_number, if(depth >= 3, ledger_account[:3], NULL) AS first_order,
       count(*) AS report_rows, sum(COLUMNS('_total$'))
FROM placed
GROUP BY ALL
