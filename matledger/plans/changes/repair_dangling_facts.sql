-- uses: stored_facts, catalog_entries
WITH judged AS (
    SELECT catalog, sheet_id,
        CASE
            WHEN class_id NOT IN (SELECT id FROM class_catalog) THEN 'unknown_class'
            WHEN NOT EXISTS (FROM catalog_entries e WHERE e.catalog = f.catalog AND id = item_id)
                THEN 'unknown_skill'
            WHEN NOT EXISTS (
                FROM class_attendance a
                WHERE a.sheet_id = f.sheet_id AND a.date = f.date AND a.class_id = f.class_id
            ) THEN 'no_attendance'
        END AS reason
    FROM stored_facts f
)
SELECT if(catalog = 'class', 'class_attendance', catalog || 's_practiced') AS table_name, sheet_id,
    count(*) FILTER (reason IS NULL) AS num_kept,
    count(*) FILTER (reason = 'unknown_class') AS num_unknown_class,
    count(*) FILTER (reason = 'unknown_skill') AS num_unknown_skill,
    count(*) FILTER (reason = 'no_attendance') AS num_no_attendance
FROM judged
GROUP BY ALL
