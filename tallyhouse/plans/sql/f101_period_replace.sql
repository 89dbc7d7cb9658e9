SELECT * FROM f101_report
UNION ALL BY NAME
SELECT * FROM f101_archive WHERE (from_date = DATE '2018-01-01' AND to_date = DATE '2018-01-31') IS NOT TRUE
