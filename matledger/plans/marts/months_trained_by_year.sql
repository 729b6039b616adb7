-- uses: class_attendance_metrics
SELECT * FROM class_attendance_metrics
WHERE metric_name = 'num_months_trained' AND aggregation_category = 'year'
