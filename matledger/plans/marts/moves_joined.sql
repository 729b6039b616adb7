SELECT f.id, sheet_id, date, year(date)::VARCHAR AS year, class_id, move_id, c.name AS move
FROM moves_practiced f LEFT JOIN move_catalog c ON c.id = move_id
