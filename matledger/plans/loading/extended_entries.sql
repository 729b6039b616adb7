-- uses: added_entries
SELECT 'class' AS catalog, * FROM class_catalog
UNION ALL BY NAME SELECT 'position' AS catalog, * FROM position_catalog
UNION ALL BY NAME SELECT 'move' AS catalog, * FROM move_catalog
UNION ALL BY NAME FROM added_entries
