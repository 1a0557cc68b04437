WITH cells AS (
    SELECT column_name, value, regexp_full_match(value, '[-+]?[0-9]+') AS is_integer
    FROM {{csv_ticket_load}} UNPIVOT (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    CASE WHEN count(value) = 0 THEN 'string'
         WHEN bool_and(is_integer AND try_cast(value AS INT) IS NOT NULL) THEN 'int'
         WHEN bool_and(is_integer AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(value, '[-+]?[0-9]+(\.[0-9]+)?')) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(value) AS filled, count(*) FILTER (is_integer) AS integer_values,
    count(*) FILTER (regexp_full_match(value, '[-+]?0[0-9]+')) AS zero_padded
FROM (SELECT column_name FROM (DESCRIBE tickets)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
