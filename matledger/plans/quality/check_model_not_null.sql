-- uses: attendance_joined, moves_joined, positions_joined, materialize_marts
SELECT *, num_null = 0 AS passed
FROM (
    SELECT model, unnest(names) AS column_name, num_rows - unnest(filled) AS num_null
    FROM (
        SELECT 'int_class_attendance_joined', count(*),
            ['date', 'year', 'month', 'class_id', 'class', 'class_type', 'class_duration'],
            [count(date), count(year), count(month), count(class_id), count(class),
                count(class_type), count(class_duration)]
        FROM attendance_joined
        UNION ALL
        SELECT 'int_moves_practiced_joined', count(*),
            ['date', 'year', 'class_id', 'move_id', 'move'],
            [count(date), count(year), count(class_id), count(move_id), count(move)]
        FROM moves_joined
        UNION ALL
        SELECT 'int_positions_practiced_joined', count(*),
            ['date', 'year', 'class_id', 'position_id', 'position'],
            [count(date), count(year), count(class_id), count(position_id), count(position)]
        FROM positions_joined
        UNION ALL
        SELECT 'class_attendance_metrics', count(*),
            ['aggregation_category'], [count(aggregation_category)]
        FROM materialize_marts WHERE mart = 'class_attendance_metrics'
        UNION ALL
        SELECT 'move_metrics', count(*),
            ['aggregation_category', 'move'], [count(aggregation_category), count(skill)]
        FROM materialize_marts WHERE mart = 'move_metrics'
        UNION ALL
        SELECT 'position_metrics', count(*),
            ['aggregation_category', 'position'], [count(aggregation_category), count(skill)]
        FROM materialize_marts WHERE mart = 'position_metrics'
    ) AS counts (model, num_rows, names, filled)
)
