-- uses: attendance_in_views
SELECT sheet_id, dashboard_view, count(*) AS classes_attended FROM attendance_in_views GROUP BY ALL
