WITH officers AS (
    SELECT issued.issuing_agency, issued.issuer_code, count(*) AS summonses,
        count(*) FILTER (now.summons_number IS NULL) AS voided,
        count(*) FILTER (now.corrected) AS amended
    FROM (SELECT DISTINCT * FROM tickets) AS issued
    LEFT JOIN {{apply_corrections}} AS now ON now.summons_number = issued.summons_number
    WHERE issued.issuing_agency IS NOT NULL AND issued.issuer_code <> '0'
    GROUP BY ALL
), rated AS (
    SELECT *, sum(voided) OVER agency / sum(summonses) OVER agency AS agency_void_rate
    FROM officers
    WINDOW agency AS (PARTITION BY issuing_agency)
)
SELECT *, (voided - summonses * agency_void_rate)
    / nullif(sqrt(summonses * agency_void_rate * (1 - agency_void_rate)), 0) AS void_z_score
FROM rated
