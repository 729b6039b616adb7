-- uses: attendance_in_views
SELECT location, dashboard_view, count(DISTINCT month) || ' months' AS time_spent_training,
    count(*) AS classes_attended, sum(duration) / 60 AS class_hours,
    count(DISTINCT sheet_id) AS num_sheets
FROM attendance_in_views WHERE location IS NOT NULL GROUP BY ALL
