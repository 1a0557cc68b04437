WITH survivors AS {{surviving_tickets}}, homes AS (
    SELECT street_name, county_normalized AS home
    FROM survivors
    WHERE county_normalized <> 'OTHER'
    GROUP BY street_name, county_normalized
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY street_name)
), moved AS (
    SELECT coalesce(nullif(county_normalized, 'OTHER'), home, 'OTHER') AS filled, count(*) AS n
    FROM survivors LEFT JOIN homes USING (street_name)
    GROUP BY ALL
)
SELECT county_normalized, count(*) AS count_before, coalesce(n, 0) AS count_after
FROM survivors LEFT JOIN moved ON filled = county_normalized
GROUP BY ALL
