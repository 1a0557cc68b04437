-- For each summons number, the latest row of the most trusted source, unless that is a void.
WITH exported AS (
    SELECT line_id, [nullif(field, '') FOR field IN fields] AS f
    FROM {{split_lines}}
    WHERE kind = 'record' AND regexp_full_match(fields[1], '[0-9]{1,18}')
), versions AS (
    SELECT 1 AS trust, 'correction' AS origin, * RENAME (corrected_at AS moment, correction_id AS id)
    FROM ticket_corrections
    UNION ALL BY NAME
    SELECT 2 AS trust, 'feed' AS origin, * RENAME (received_at AS moment, feed_id AS id)
    FROM ticket_feed
    UNION ALL BY NAME SELECT 3 AS trust, 'yearly' AS origin, * FROM tickets
    UNION ALL BY NAME
    SELECT 4 AS trust, 'export' AS origin, line_id AS id, f[1]::BIGINT AS summons_number,
        f[2] AS plate_id, f[5] AS issue_date, f[6] AS violation_code, f[9] AS issuing_agency,
        f[12] AS violation_time, f[13] AS violation_county, f[15] AS street_name
    FROM exported
)
SELECT * EXCLUDE (trust, moment, id, voided) FROM versions
QUALIFY voided IS NOT TRUE
    AND 1 = row_number() OVER (PARTITION BY summons_number ORDER BY trust, moment DESC, id DESC)
