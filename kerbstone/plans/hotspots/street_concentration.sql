SELECT street_name, row_number() OVER ranking AS place, count AS ticket_count,
    (sum(count) OVER ranking)::BIGINT AS cumulative_count,
    cumulative_count / sum(count) OVER () AS cumulative_share
FROM {{hotspots_street}}
WHERE street_name IS NOT NULL
WINDOW ranking AS (ORDER BY count DESC, street_name)
