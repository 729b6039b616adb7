WITH events AS (
    SELECT *, 'original' AS op FROM attendance_log SEMI JOIN log_edits USING (row_no)
    UNION ALL BY NAME SELECT DISTINCT * FROM log_edits
),
ended AS (
    SELECT *, lead(edited_at) OVER (PARTITION BY row_no ORDER BY edited_at NULLS FIRST, edit_id)
        AS valid_to
    FROM events
)
SELECT row_no,
    row_number() OVER (PARTITION BY row_no ORDER BY edited_at NULLS FIRST, edit_id)::INT AS version,
    edit_id, sheet_id, date, class, notes, position1, position2, position3,
    move1, move2, move3, move4, edited_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended WHERE op <> 'delete'
