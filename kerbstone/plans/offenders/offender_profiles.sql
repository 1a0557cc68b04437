SELECT plate_id, count(*) AS violation_count,
    min(violation_iso_timestamp) AS first_timestamp, max(violation_iso_timestamp) AS last_timestamp,
    count(DISTINCT street_name) AS street_count, count(DISTINCT violation_code) AS code_count,
    first(street_name ORDER BY on_street DESC, street_name) AS top_street,
    first(violation_code ORDER BY with_code DESC, violation_code) AS top_code
FROM (
    SELECT *,
        count(street_name) OVER (PARTITION BY plate_id, street_name) AS on_street,
        count(violation_code) OVER (PARTITION BY plate_id, violation_code) AS with_code
    FROM {{offenders_repeated}}
)
GROUP BY plate_id
