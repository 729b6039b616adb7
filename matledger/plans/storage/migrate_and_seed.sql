SELECT catalog, row_number() OVER (PARTITION BY catalog ORDER BY id) AS id,
    name, type, duration, location,
    TIMESTAMPTZ '2025-01-12 17:00:00+00' AS created_at,
    TIMESTAMPTZ '2025-01-12 17:00:00+00' AS updated_at
FROM (
    SELECT 'class' AS catalog, * FROM class_catalog
    UNION ALL BY NAME SELECT 'position' AS catalog, * FROM position_catalog
    UNION ALL BY NAME SELECT 'move' AS catalog, * FROM move_catalog
)
