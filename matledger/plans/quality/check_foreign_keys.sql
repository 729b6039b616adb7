-- uses: stored_facts, catalog_entries
WITH children AS (
    SELECT *, if(catalog = 'class', 'class_attendance', catalog || 's_practiced') AS child_table
    FROM stored_facts
)
SELECT child_table, 'class_attendance' AS parent_table, sheet_id, date, class_id AS missing_id,
    count(*) AS num_rows
FROM children ANTI JOIN class_attendance USING (sheet_id, date, class_id) GROUP BY ALL
UNION ALL
SELECT child_table, 'class_catalog', NULL, NULL, class_id, count(*)
FROM children WHERE class_id NOT IN (SELECT id FROM class_catalog) GROUP BY ALL
UNION ALL
SELECT child_table, catalog || '_catalog', NULL, NULL, item_id, count(*)
FROM children c ANTI JOIN catalog_entries e ON e.catalog = c.catalog AND e.id = c.item_id
WHERE catalog <> 'class' GROUP BY ALL
