-- Each CSV line with its kind and its unquoted fields.
WITH written AS (
    SELECT line_id, file_name, line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM ticket_lines
)
SELECT line_id, file_name,
    [CASE WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"') ELSE piece END
        FOR piece IN pieces] AS fields,
    CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
         WHEN array_to_string(pieces, ',') <> line_text THEN 'badly_quoted'
         WHEN fields[1] = 'Summons Number' THEN 'header'
         ELSE 'record' END AS kind
FROM written
