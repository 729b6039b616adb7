-- uses: class_attendance_metrics
SELECT * FROM class_attendance_metrics
WHERE metric_name = 'num_class_minutes' AND aggregation_category = 'month'
