-- uses: class_attendance_metrics
SELECT * FROM class_attendance_metrics
WHERE metric_name = 'num_classes_attended' AND aggregation_category = 'month'
