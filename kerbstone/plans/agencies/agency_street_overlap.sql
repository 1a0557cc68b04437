WITH visits AS (
    SELECT issuing_agency AS agency, street_name, issue_day,
        count(*) OVER (PARTITION BY issuing_agency) AS total
    FROM {{attributed_tickets}}
    WHERE street_name IS NOT NULL
    GROUP BY issuing_agency, street_name, issue_day
)
SELECT a.agency AS agency_a, b.agency AS agency_b, count(*) AS shared_street_days,
    count(*) / (a.total + b.total - count(*)) AS overlap
FROM visits AS a JOIN visits AS b USING (street_name, issue_day)
WHERE a.agency < b.agency
GROUP BY a.agency, b.agency, a.total, b.total
