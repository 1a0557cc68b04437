SELECT issuing_agency, count(DISTINCT issuer_code) AS issuers, count(*) AS shifts,
    avg(n) AS avg_per_shift, median(n) AS median_per_shift, max(n) AS max_per_shift
FROM (
    SELECT issuing_agency, issuer_code, issue_day, count(*) AS n
    FROM {{attributed_tickets}}
    WHERE issuer_code <> '0'
    GROUP BY ALL
)
GROUP BY ALL
