WITH given AS (SELECT * EXCLUDE (arrived_at) FROM ft_posting_f),
fates AS (
    SELECT oper_date, 'kept' AS fate FROM (SELECT * FROM given INTERSECT ALL SELECT * FROM load_postings)
    UNION ALL SELECT oper_date, 'removed' FROM (SELECT * FROM given EXCEPT ALL SELECT * FROM load_postings)
    UNION ALL SELECT oper_date, 'added' FROM (SELECT * FROM load_postings EXCEPT ALL SELECT * FROM given)
)
SELECT oper_date, count(*) FILTER (fate = 'kept') AS kept_rows, count(*) FILTER (fate = 'removed') AS removed_rows,
       count(*) FILTER (fate = 'added') AS added_rows, bool_or(fate <> 'kept') AS needs_recompute
FROM fates
GROUP BY oper_date
