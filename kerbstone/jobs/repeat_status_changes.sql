SELECT plate_id, count(*) FILTER (was) AS count_before, count(*) FILTER (stays) AS count_after,
    CASE WHEN count_before < 5 THEN 'entered' WHEN count_after < 5 THEN 'left'
         ELSE 'recounted' END AS change_type
FROM {{tickets_before_and_after}}
WHERE plate_id <> 'BLANKPLATE'
GROUP BY plate_id
HAVING count_before <> count_after AND greatest(count_before, count_after) >= 5
