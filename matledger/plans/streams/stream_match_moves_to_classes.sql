SELECT sheet_id, date, class_id, id AS move_row_id, move_id,
    CASE
        WHEN id IS NULL THEN 'no_moves'
        WHEN a.sheet_id IS NULL THEN 'no_attendance'
        ELSE 'matched'
    END AS status
FROM class_attendance a FULL JOIN moves_practiced USING (sheet_id, date, class_id)
