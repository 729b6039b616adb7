-- uses: shared_sessions
WITH RECURSIVE links AS (SELECT sheet_id, partner_id FROM shared_sessions WHERE num_shared >= 3),
reached AS (
    SELECT sheet_id, sheet_id AS origin FROM class_attendance
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (sheet_id) WHERE origin < partner_id
)
SELECT sheet_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size,
    (SELECT count(*) FROM links WHERE links.sheet_id = c.sheet_id) AS num_partners
FROM (SELECT sheet_id, min(origin) AS circle_id FROM reached GROUP BY ALL) c
