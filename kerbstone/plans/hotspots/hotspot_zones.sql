WITH RECURSIVE corners AS (
    SELECT least(street_name, intersecting_street) AS a,
        greatest(street_name, intersecting_street) AS b, count(*) AS n
    FROM {{surviving_tickets}}
    WHERE street_name <> intersecting_street
    GROUP BY ALL
    HAVING n >= 5
), links AS (
    SELECT a AS street_name, b AS neighbour FROM corners UNION ALL SELECT b, a FROM corners
), reach AS (
    SELECT street_name, street_name AS origin FROM links
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (street_name) WHERE origin < neighbour
), zones AS (
    SELECT street_name, min(origin) AS zone_name FROM reach GROUP BY ALL
)
SELECT street_name, zone_name, count(*) OVER (PARTITION BY zone_name) AS zone_streets, zone_tickets
FROM zones
JOIN (
    SELECT zone_name, sum(n)::BIGINT AS zone_tickets
    FROM corners JOIN zones ON a = street_name
    GROUP BY ALL
) USING (zone_name)
