WITH held AS (
    SELECT plate_id, violation_code AS code, count(*) OVER (PARTITION BY violation_code) AS plates
    FROM tickets
    WHERE plate_id <> 'BLANKPLATE' AND violation_code IS NOT NULL
    GROUP BY plate_id, violation_code
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS both_plates,
    a.plates AS plates_a, b.plates AS plates_b,
    both_plates * (SELECT count(DISTINCT plate_id) FROM held) / (a.plates * b.plates) AS lift
FROM held AS a JOIN held AS b ON a.plate_id = b.plate_id AND a.code < b.code
GROUP BY a.code, b.code, a.plates, b.plates
HAVING both_plates >= 5
