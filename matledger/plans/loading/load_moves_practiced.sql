-- uses: staged_moves, passing_sheets
SELECT row_number() OVER (ORDER BY slot, row_no, class_id, move_id) AS id,
    sheet_id, date, class_id, move_id,
    TIMESTAMPTZ '2025-01-12 17:00:00+00' AS created_at, created_at AS updated_at
FROM staged_moves SEMI JOIN passing_sheets USING (sheet_id)
