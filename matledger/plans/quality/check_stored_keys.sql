-- uses: create_tables
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS num_rows, count(n) AS num_keys,
    count(*) FILTER (n > 1) AS num_repeated_keys
FROM (SELECT table_name FROM create_tables)
LEFT JOIN (
    SELECT 'class_catalog' AS table_name, count(*) AS n FROM class_catalog GROUP BY id
    UNION ALL SELECT 'position_catalog', count(*) FROM position_catalog GROUP BY id
    UNION ALL SELECT 'move_catalog', count(*) FROM move_catalog GROUP BY id
    UNION ALL SELECT 'positions_practiced', count(*) FROM positions_practiced GROUP BY id
    UNION ALL SELECT 'moves_practiced', count(*) FROM moves_practiced GROUP BY id
    UNION ALL
    SELECT 'class_attendance', count(*) FROM class_attendance GROUP BY sheet_id, date, class_id
) USING (table_name)
GROUP BY table_name
