WITH frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM tickets UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE summons_number)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_rows,
    count(value) AS distinct_values, max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_rows
FROM (SELECT column_name FROM (DESCRIBE tickets) WHERE column_type = 'VARCHAR')
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
