SELECT street_name, count(*) AS count FROM {{time_total}} GROUP BY ALL
