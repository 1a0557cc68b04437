WITH survivors AS (
    SELECT * FROM {{surviving_records}} WHERE issuing_agency IS NOT NULL AND issue_day IS NOT NULL
), stats AS (
    SELECT issuing_agency, avg(n) AS avg_tickets_per_day, min(n) AS min_tickets_per_day,
        max(n) AS max_tickets_per_day, stddev_samp(n) AS stddev_tickets_per_day,
        count(*) AS active_days
    FROM (SELECT issuing_agency, issue_day, count(*) AS n FROM survivors GROUP BY ALL)
    GROUP BY ALL
)
SELECT *
FROM (SELECT issuing_agency, county_normalized, count(*) AS count FROM survivors GROUP BY ALL)
LEFT JOIN agencies USING (issuing_agency)
JOIN stats USING (issuing_agency)
