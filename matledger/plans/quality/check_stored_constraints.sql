-- uses: check_stored_keys, check_foreign_keys
WITH nulls AS (
    SELECT 'class_catalog' AS table_name, count(*) - count(COLUMNS(*)) FROM class_catalog
    UNION ALL BY NAME
    SELECT 'position_catalog' AS table_name, count(*) - count(COLUMNS(*)) FROM position_catalog
    UNION ALL BY NAME
    SELECT 'move_catalog' AS table_name, count(*) - count(COLUMNS(*)) FROM move_catalog
    UNION ALL BY NAME
    SELECT 'class_attendance' AS table_name, count(*) - count(COLUMNS(*)) FROM class_attendance
    UNION ALL BY NAME
    SELECT 'moves_practiced' AS table_name, count(*) - count(COLUMNS(*)) FROM moves_practiced
    UNION ALL BY NAME
    SELECT 'positions_practiced' AS table_name, count(*) - count(COLUMNS(*))
    FROM positions_practiced
), declared (child_table, parent_table) AS (
    VALUES ('class_attendance', 'class_catalog'),
        ('moves_practiced', 'class_catalog'),
        ('moves_practiced', 'class_attendance'),
        ('moves_practiced', 'move_catalog'),
        ('positions_practiced', 'class_catalog'),
        ('positions_practiced', 'class_attendance'),
        ('positions_practiced', 'position_catalog')
), rules (table_name, rule, num_violations) AS (
    SELECT table_name, 'primary key', num_rows - num_keys FROM check_stored_keys
    UNION ALL
    SELECT child_table, 'refers to ' || parent_table, coalesce(sum(num_rows), 0)::BIGINT
    FROM declared LEFT JOIN check_foreign_keys USING (child_table, parent_table) GROUP BY ALL
    UNION ALL
    SELECT table_name, 'requires ' || column_name, num_null
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE num_null)
    WHERE column_name NOT IN ('notes', 'created_at', 'updated_at')
)
SELECT *, num_violations = 0 AS passed FROM rules
