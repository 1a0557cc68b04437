WITH versions AS (
    SELECT * FROM ticket_corrections UNION BY NAME SELECT *, false AS voided FROM tickets
), contents AS (
    SELECT corrected_at, correction_id, summons_number, NOT voided AS stands,
        to_json(struct_pack(
            *COLUMNS(* EXCLUDE (corrected_at, correction_id, summons_number, voided))
        )) AS content
    FROM versions
), paired AS (
    SELECT *, coalesce(lag(stands) OVER ticket, false) AS stood, lag(content) OVER ticket AS earlier
    FROM contents
    WINDOW ticket AS (PARTITION BY summons_number ORDER BY corrected_at NULLS FIRST, correction_id)
), compared AS (
    SELECT *, list_filter(
        json_keys(content), lambda field: (content ->> field) IS DISTINCT FROM (earlier ->> field)
    ) AS differing
    FROM paired
    WHERE correction_id IS NOT NULL
)
SELECT corrected_at, correction_id, summons_number,
    CASE WHEN stood AND NOT stands THEN 'voided'
         WHEN stands AND NOT stood THEN 'added'
         WHEN stands AND differing <> [] THEN 'amended'
         ELSE 'none' END AS effect,
    CASE WHEN effect = 'amended' THEN array_to_string(differing, ',') END AS changed_fields
FROM compared
