-- uses: position_metrics
SELECT * FROM position_metrics
WHERE metric_name = 'num_times_practiced' AND aggregation_category = 'year'
