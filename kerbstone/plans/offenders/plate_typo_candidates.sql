-- One edit apart: the same text before and after a gap of one character in one or both plates.
WITH gapped AS (
    SELECT *, plate_id[1:kept] AS head, plate_id[kept + gap + 1:] AS tail
    FROM {{vehicles}}, unnest(range(length(plate_id) + 1)) AS k (kept), range(2) AS g (gap)
)
SELECT DISTINCT registration_state, vehicle_make, a.plate_id AS plate_a, b.plate_id AS plate_b,
    a.ticket_count AS tickets_a, b.ticket_count AS tickets_b
FROM gapped AS a JOIN gapped AS b USING (registration_state, vehicle_make, head, tail)
WHERE a.plate_id < b.plate_id
