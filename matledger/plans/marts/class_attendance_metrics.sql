-- uses: pooled_facts AS facts, marts_of_facts
SELECT metric_name, aggregation_category, aggregation_value, metric_value
FROM marts_of_facts WHERE mart = 'class_attendance_metrics'
