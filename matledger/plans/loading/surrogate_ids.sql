-- uses: staged_moves
SELECT row_number() OVER (ORDER BY slot, row_no, class_id, move_id) AS id,
    sheet_id, date, class_id, move_id
FROM staged_moves
