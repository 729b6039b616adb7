-- uses: attendance_rows, staged_moves, staged_positions
SELECT table_name, unnest(names) AS column_name, num_rows, num_rows - unnest(filled) AS num_null
FROM (
    SELECT 'class_attendance', count(*), ['date', 'class_id'], [count(date), count(class_id)]
    FROM attendance_rows
    UNION ALL
    SELECT 'moves_practiced', count(*), ['date', 'class_id', 'move_id'],
        [count(date), count(class_id), count(move_id)]
    FROM staged_moves
    UNION ALL
    SELECT 'positions_practiced', count(*), ['date', 'class_id', 'position_id'],
        [count(date), count(class_id), count(position_id)]
    FROM staged_positions
) AS counts (table_name, num_rows, names, filled)
