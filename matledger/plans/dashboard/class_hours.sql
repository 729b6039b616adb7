-- uses: attendance_in_views
SELECT sheet_id, dashboard_view, sum(duration) / 60 AS class_hours
FROM attendance_in_views GROUP BY ALL
