-- uses: passing_sheets, attendance_rows, staged_skills, stored_facts
WITH skills AS (
    SELECT side, sheet_id, date, class_id,
        list(skill_id ORDER BY skill_id) FILTER (catalog = 'position') AS positions,
        list(skill_id ORDER BY skill_id) FILTER (catalog = 'move') AS moves
    FROM (
        SELECT 'new' AS side, catalog, sheet_id, date, class_id, skill_id FROM staged_skills
        UNION ALL SELECT 'old', * FROM stored_facts
    )
    GROUP BY ALL
),
visits AS (
    SELECT *
    FROM (
        SELECT 'new' AS side, sheet_id, date, class_id, notes FROM attendance_rows
        UNION ALL SELECT 'old', sheet_id, date, class_id, notes FROM class_attendance
    )
    SEMI JOIN passing_sheets USING (sheet_id)
    LEFT JOIN skills USING (side, sheet_id, date, class_id)
),
compared AS (
    SELECT sheet_id, date, class_id, concat(n.side, o.side) AS sides,
        if(sides = 'newold', n.notes IS DISTINCT FROM o.notes, NULL) AS notes_differ,
        if(sides = 'newold', n.positions IS DISTINCT FROM o.positions, NULL) AS positions_differ,
        if(sides = 'newold', n.moves IS DISTINCT FROM o.moves, NULL) AS moves_differ
    FROM (FROM visits WHERE side = 'new') n
    FULL JOIN (FROM visits WHERE side = 'old') o USING (sheet_id, date, class_id)
)
SELECT sheet_id, date, class_id,
    CASE
        WHEN sides = 'new' THEN 'added'
        WHEN sides = 'old' THEN 'removed'
        WHEN notes_differ OR positions_differ OR moves_differ THEN 'changed'
        ELSE 'unchanged'
    END AS change,
    notes_differ, positions_differ, moves_differ
FROM compared
