-- uses: judged_log, attendance_rows, staged_skills
SELECT *
FROM (
    SELECT row_no, class_id, catalog AS kind, slot, skill_id, sheet_id, date FROM staged_skills
    UNION ALL
    SELECT row_no, class_id, 'attendance', 0, NULL, sheet_id, date FROM attendance_rows
)
WHERE row_no IN (SELECT row_no FROM judged_log WHERE reasons = [])
