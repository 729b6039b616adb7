-- uses: materialize_marts
SELECT sheet_id, dashboard_view, metric_name, aggregation_category, aggregation_value, metric_value
FROM (SELECT unnest(['Overall', 'OVERALL', '2023', '2022', '1999', '2023-01']) AS dashboard_view)
JOIN materialize_marts
    ON aggregation_value = lower(dashboard_view)
    AND aggregation_category = if(regexp_full_match(dashboard_view, '\d+'), 'year', 'overall')
WHERE mart = 'class_attendance_metrics'
