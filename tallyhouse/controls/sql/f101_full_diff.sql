WITH cells AS (
    SELECT from_date, to_date, ledger_account, characteristic, measure,
           CASE WHEN bool_and(edited) THEN 'added' WHEN bool_or(edited) THEN 'changed' ELSE 'removed' END AS change,
           sum(amount) FILTER (NOT edited) AS original_value, sum(amount) FILTER (edited) AS copy_value
    FROM (
        SELECT *, true AS edited FROM f101_import_replace
        UNION ALL BY NAME
        SELECT *, false AS edited FROM f101_archive
    )
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('_(rub|val|total)$')))
    GROUP BY ALL
)
SELECT * FROM cells WHERE change = 'changed' AND original_value IS DISTINCT FROM copy_value
UNION
SELECT from_date, to_date, ledger_account, characteristic, '*', change, NULL, NULL FROM cells WHERE change <> 'changed'
