SELECT DISTINCT *, false AS corrected FROM tickets ANTI JOIN ticket_corrections USING (summons_number)
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id, corrected_at, voided), true AS corrected
FROM ticket_corrections
QUALIFY NOT voided AND 1 = row_number() OVER (
    PARTITION BY summons_number ORDER BY corrected_at DESC, correction_id DESC)
