-- uses: materialize_marts AS rebuilt, earlier_facts AS facts, marts_of_facts AS earlier
SELECT sheet_id, metric_name, aggregation_category, aggregation_value, rebuilt.metric_value,
    CASE
        WHEN earlier.mart IS NULL THEN 'inserted'
        WHEN earlier.metric_value IS DISTINCT FROM rebuilt.metric_value THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM rebuilt
LEFT JOIN earlier USING (sheet_id, metric_name, aggregation_category, aggregation_value)
WHERE rebuilt.mart = 'class_attendance_metrics'
