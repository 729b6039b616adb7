-- uses: attendance_in_views
SELECT DISTINCT sheet_id, dashboard_view,
    if(dashboard_view = 'Overall', 'overall', 'year') AS aggregation_category,
    lower(dashboard_view) AS aggregation_value
FROM attendance_in_views
