-- uses: weekly_sheets
-- The log as each run sees it, each load standing as a sheet of its own.
WITH versions AS (
    SELECT *, 'insert' AS op FROM attendance_log UNION ALL BY NAME SELECT * FROM log_edits
),
seen AS (
    SELECT *
    FROM (SELECT DISTINCT run_at FROM weekly_sheets), versions
    WHERE received_at IS NULL OR received_at <= run_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_at, row_no ORDER BY edited_at DESC NULLS LAST, edit_id DESC
    )
)
SELECT * REPLACE (row_number() OVER (ORDER BY run_at, row_no) AS row_no, load_no AS sheet_id)
FROM (FROM seen JOIN weekly_sheets USING (run_at, sheet_id))
WHERE op <> 'delete'
