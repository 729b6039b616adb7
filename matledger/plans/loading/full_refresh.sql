-- uses: stored_facts, refreshed_facts, passing_sheets
WITH sheets AS (SELECT sheet_id FROM attendance_log UNION SELECT sheet_id FROM stored_facts)
SELECT s.sheet_id,
    CASE
        WHEN s.sheet_id IN (FROM passing_sheets) THEN 'loaded'
        WHEN s.sheet_id IN (SELECT sheet_id FROM attendance_log) THEN 'failed'
        ELSE 'kept'
    END AS status,
    (
        SELECT count(*) FROM stored_facts f SEMI JOIN passing_sheets USING (sheet_id)
        WHERE f.sheet_id = s.sheet_id
    ) AS deleted_rows,
    count(*) FILTER (catalog = 'class') AS attendance_rows,
    count(*) FILTER (catalog = 'move') AS move_rows,
    count(*) FILTER (catalog = 'position') AS position_rows
FROM sheets s LEFT JOIN refreshed_facts r ON r.sheet_id = s.sheet_id
GROUP BY s.sheet_id
