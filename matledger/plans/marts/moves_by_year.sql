-- uses: move_metrics
SELECT * FROM move_metrics
WHERE metric_name = 'num_times_practiced' AND aggregation_category = 'year'
