SELECT f.id, sheet_id, date, year(date)::VARCHAR AS year, class_id, position_id, c.name AS position
FROM positions_practiced f LEFT JOIN position_catalog c ON c.id = position_id
