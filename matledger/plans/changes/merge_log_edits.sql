WITH deciding AS (
    SELECT * FROM log_edits
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * EXCLUDE (entered_at), NULL::BIGINT AS last_edit_id
FROM attendance_log ANTI JOIN deciding USING (row_no)
UNION ALL BY NAME
SELECT * EXCLUDE (edit_id, op, edited_at, received_at), edit_id AS last_edit_id
FROM deciding WHERE op <> 'delete'
