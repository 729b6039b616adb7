-- uses: staged_skills
SELECT row_no, sheet_id, date, class_id, slot, skill_id AS position_id
FROM staged_skills WHERE catalog = 'position'
