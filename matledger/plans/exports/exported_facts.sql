-- uses: exports_as_log AS attendance_log, attendance_rows, staged_skills, published_exports
SELECT catalog, p.sheet_id, date, class_id, item_id, export_id, notes
FROM (
    SELECT 'class' AS catalog, sheet_id, date, class_id, class_id AS item_id, notes
    FROM attendance_rows
    UNION ALL
    SELECT catalog, sheet_id, date, class_id, skill_id, NULL FROM staged_skills
) f
JOIN published_exports p ON p.export_id = f.sheet_id
