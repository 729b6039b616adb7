SELECT 'class' AS catalog, id, name FROM class_catalog
UNION ALL SELECT 'position', id, name FROM position_catalog
UNION ALL SELECT 'move', id, name FROM move_catalog
