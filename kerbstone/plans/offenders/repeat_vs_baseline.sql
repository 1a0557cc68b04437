WITH flagged AS (
    SELECT *, count(*) OVER (PARTITION BY plate_id) >= 5 AS is_repeat FROM {{offenders_total}}
)
SELECT attribute, attribute_value,
    count(*) AS all_tickets, count(*) FILTER (is_repeat) AS repeat_tickets,
    repeat_tickets / all_tickets AS repeat_share,
    repeat_share / (SELECT nullif(avg(is_repeat::INT), 0) FROM flagged) AS lift
FROM flagged UNPIVOT INCLUDE NULLS (
    attribute_value FOR attribute IN (plate_type, vehicle_make, violation_code, street_name))
GROUP BY attribute, attribute_value
