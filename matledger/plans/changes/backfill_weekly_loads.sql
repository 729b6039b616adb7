-- uses: weekly_sheets AS loads, weekly_rows AS attendance_log, passing_sheets, attendance_rows, staged_skills, stored_facts
WITH judged AS (
    SELECT *, max(load_no) FILTER (passes) OVER (PARTITION BY sheet_id ORDER BY run_at) AS last_good
    FROM (SELECT *, load_no IN (FROM passing_sheets) AS passes FROM loads)
),
facts AS (
    SELECT true AS is_new, sheet_id AS owner, 'class' AS catalog FROM attendance_rows
    UNION ALL SELECT true, sheet_id, catalog FROM staged_skills
    UNION ALL SELECT false, sheet_id, catalog FROM stored_facts
)
SELECT run_at, sheet_id, if(passes, 'loaded', 'failed') AS status,
    count(*) FILTER (catalog = 'class') AS attendance_rows,
    count(*) FILTER (catalog = 'move') AS move_rows,
    count(*) FILTER (catalog = 'position') AS position_rows
FROM judged
LEFT JOIN facts ON is_new = (last_good IS NOT NULL) AND owner = coalesce(last_good, sheet_id)
GROUP BY ALL
