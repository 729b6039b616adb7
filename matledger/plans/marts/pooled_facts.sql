-- uses: stored_facts
-- The facts of all athletes as if they were one sheet.
SELECT * REPLACE (0 AS sheet_id) FROM stored_facts
