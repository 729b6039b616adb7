-- uses: attendance_in_views
SELECT sheet_id, dashboard_view, 'num_classes_attended' AS metric_name,
    'month' AS aggregation_category, strftime(date, '%m') AS month, count(*) AS num_classes,
    strftime(date, '%Y') AS year
FROM attendance_in_views GROUP BY ALL
