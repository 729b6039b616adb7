-- uses: staged_skills
SELECT row_no, sheet_id, date, class_id, slot, skill_id AS move_id
FROM staged_skills WHERE catalog = 'move'
