-- uses: stored_facts, passing_sheets, attendance_rows, staged_skills
SELECT * FROM stored_facts ANTI JOIN passing_sheets USING (sheet_id)
UNION ALL
SELECT 'class', sheet_id, date, class_id, class_id
FROM attendance_rows SEMI JOIN passing_sheets USING (sheet_id)
UNION ALL
SELECT catalog, sheet_id, date, class_id, skill_id
FROM staged_skills SEMI JOIN passing_sheets USING (sheet_id)
