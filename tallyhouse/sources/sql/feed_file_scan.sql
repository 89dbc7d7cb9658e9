WITH files AS (
    SELECT feed, delivery, file_id, any_value(names) AS names,
           count(*) - 1 AS data_lines,
           count(*) FILTER (len(fields) <> len(names)) AS ragged_lines
    FROM split_lines
    WHERE feed <> 'report'
    GROUP BY ALL
)
SELECT feed, delivery, file_id,
       array_to_string(names, ',') AS header_columns,
       coalesce(array_to_string(
           [name FOR name, place IN names IF NOT list_contains(wanted, name) OR list_position(names, name) < place],
           ','), '') AS extra_columns,
       coalesce(array_to_string(
           [name FOR name IN wanted IF NOT list_contains(names, name)],
           ','), '') AS missing_columns,
       data_lines, ragged_lines
FROM files
JOIN (SELECT feed, list(name ORDER BY place) AS wanted FROM feed_columns GROUP BY feed) USING (feed)
