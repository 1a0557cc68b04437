-- One row per ticket of the yearly file: that with the lowest summons number.
SELECT *, count(*) OVER ticket AS source_rows
FROM {{ticket_rows}}
WINDOW ticket AS (PARTITION BY plate_id, street_name, violation_code, issued_at)
QUALIFY row_number() OVER (ticket ORDER BY summons_number) = 1
