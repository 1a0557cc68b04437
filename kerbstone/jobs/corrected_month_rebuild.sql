SELECT coalesce(strftime(issued_at, '%Y-%m'), 'unknown') AS ticket_month,
    count(*) FILTER (was) AS rows_before, count(*) FILTER (NOT was) AS rows_added,
    count(*) FILTER (NOT stays) AS rows_removed, count(*) FILTER (stays) AS rows_after
FROM {{tickets_before_and_after}}
GROUP BY ALL
