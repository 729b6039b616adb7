-- uses: catalog_entries, stored_facts
WITH offered (place, catalog, name, type, duration, location) AS (
    VALUES
        (1, 'move', 'Lantern Spin', 'Throw', NULL, NULL),
        (2, 'move', 'Twin Bellows', 'Throw', NULL, NULL),
        (3, 'move', 'Tinker''s Latch', 'Throw', NULL, NULL),
        (4, 'move', 'Millstone Drop', 'Throw', NULL, NULL),
        (5, 'position', 'Bellows Seat', NULL, NULL, NULL),
        (6, 'class', 'free rounds', 'Solo', 60, 'Online')
),
used AS (
    SELECT catalog, id FROM catalog_entries
    UNION ALL SELECT catalog, item_id FROM stored_facts
    UNION ALL SELECT 'class', class_id FROM stored_facts
)
SELECT * EXCLUDE (place), true AS added,
    row_number() OVER (PARTITION BY catalog ORDER BY place)
    + (SELECT coalesce(max(id), 0) FROM used WHERE used.catalog = offered.catalog) AS id
FROM offered ANTI JOIN catalog_entries USING (catalog, name)
