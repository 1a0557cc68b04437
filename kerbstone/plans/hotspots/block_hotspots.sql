WITH numbered AS (
    SELECT street_name, regexp_extract(house_number, '^[0-9]+') AS digits
    FROM {{surviving_tickets}}
)
SELECT street_name,
    regexp_replace(regexp_replace(digits, '[0-9]{1,2}$', '00'), '^0+([0-9])', '\1') AS block_start,
    count(*) AS ticket_count,
    count(*) / sum(count(*)) OVER (PARTITION BY street_name) AS street_share
FROM numbered
WHERE street_name IS NOT NULL AND digits <> ''
GROUP BY street_name, block_start
