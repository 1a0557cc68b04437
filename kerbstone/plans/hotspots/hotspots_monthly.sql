SELECT year(issue_day)::INT AS year, month(issue_day)::INT AS month, count(*) AS count
FROM {{surviving_tickets}}
GROUP BY ALL
