WITH ordered AS (
    SELECT *, row_number() OVER history AS place, lag(status IS DISTINCT FROM 'success') OVER history AS after_trouble
    FROM etl_log
    WINDOW history AS (PARTITION BY table_name ORDER BY start_time NULLS FIRST, log_id)
)
SELECT table_name, count(*) AS runs,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'error') AS errors,
       count(*) FILTER (status = 'started' AND end_time IS NULL) AS hung,
       count(*) FILTER (after_trouble) AS reruns,
       last(status ORDER BY place) AS last_status,
       ifnull(sum(rows_loaded) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
       max(end_time) FILTER (status = 'success') AS last_success_at
FROM ordered
GROUP BY table_name
