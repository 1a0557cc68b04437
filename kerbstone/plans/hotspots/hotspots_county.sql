SELECT county_normalized, count(*) AS count FROM {{surviving_tickets}} GROUP BY ALL
