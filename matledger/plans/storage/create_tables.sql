SELECT table_name, own_columns || ['created_at', 'updated_at'] AS column_names, num_rows
FROM (
    SELECT 'class_catalog', ['id', 'type', 'duration', 'location', 'name'], count(*)
    FROM class_catalog
    UNION ALL
    SELECT 'position_catalog', ['id', 'name'], count(*) FROM position_catalog
    UNION ALL
    SELECT 'move_catalog', ['id', 'type', 'name'], count(*) FROM move_catalog
    UNION ALL
    SELECT 'class_attendance', ['sheet_id', 'date', 'class_id', 'notes'], count(*)
    FROM class_attendance
    UNION ALL
    SELECT 'positions_practiced', ['id', 'sheet_id', 'date', 'class_id', 'position_id'], count(*)
    FROM positions_practiced
    UNION ALL
    SELECT 'moves_practiced', ['id', 'sheet_id', 'date', 'class_id', 'move_id'], count(*)
    FROM moves_practiced
) AS sizes (table_name, own_columns, num_rows)
