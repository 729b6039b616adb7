-- The three facts in one table. The catalog says what item_id refers to.
SELECT 'class' AS catalog, sheet_id, date, class_id, class_id AS item_id FROM class_attendance
UNION ALL SELECT 'position', sheet_id, date, class_id, position_id FROM positions_practiced
UNION ALL SELECT 'move', sheet_id, date, class_id, move_id FROM moves_practiced
