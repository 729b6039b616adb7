-- uses: attendance_in_views, skill_rank, last_updated AS load_times
WITH months AS (
    SELECT sheet_id, dashboard_view, month, count(*) AS classes, sum(duration) AS minutes
    FROM attendance_in_views GROUP BY ALL
),
pages AS (
    SELECT sheet_id, dashboard_view, count(*) || ' months' AS time_spent_training,
        sum(classes)::BIGINT AS classes_attended, sum(minutes) / 60 AS class_hours,
        list(month || '=' || classes ORDER BY month) AS monthly_classes
    FROM months GROUP BY ALL
),
charts AS (
    SELECT sheet_id, dashboard_view,
        list(skill ORDER BY sort_order) FILTER (skill_type = 'position' AND rank = 1) AS positions,
        list(skill ORDER BY sort_order) FILTER (skill_type = 'move' AND rank = 1) AS moves,
        list(skill ORDER BY sort_order) FILTER (skill_type = 'move' AND rank < 10) AS chart
    FROM skill_rank GROUP BY ALL
)
SELECT sheet_id, dashboard_view, time_spent_training, classes_attended, class_hours,
    coalesce(positions, []) AS top_positions, coalesce(moves, []) AS top_moves,
    coalesce(chart, []) AS move_chart, monthly_classes, last_updated
FROM pages LEFT JOIN charts USING (sheet_id, dashboard_view) JOIN load_times USING (sheet_id)
