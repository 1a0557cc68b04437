WITH written AS (
    SELECT DISTINCT issuer_code, plate_id, street_name, violation_code, issued_at,
        violation_iso_timestamp
    FROM {{feed_rows}}
    WHERE clock_readable AND issued_at IS NOT NULL AND issuer_code <> '0'
), marked AS (
    SELECT *, issued_at > lag(issued_at) OVER (PARTITION BY issuer_code ORDER BY issued_at)
        + INTERVAL 30 MINUTES AS after_pause
    FROM written
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY issuer_code ORDER BY issued_at) AS patrol
    FROM marked
)
SELECT issuer_code,
    min(violation_iso_timestamp) AS round_start, max(violation_iso_timestamp) AS round_end,
    count(*) AS ticket_count, count(DISTINCT street_name) AS street_count
FROM numbered
GROUP BY issuer_code, patrol
