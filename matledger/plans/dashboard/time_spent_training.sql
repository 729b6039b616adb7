-- uses: attendance_in_views
SELECT sheet_id, dashboard_view, count(DISTINCT month) || ' months' AS time_spent_training
FROM attendance_in_views GROUP BY ALL
