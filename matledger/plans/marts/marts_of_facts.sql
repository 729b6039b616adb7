-- uses: catalog_entries
-- Every sheet's three marts, from a table called facts that is shaped like stored_facts.
WITH periods AS (
    SELECT *, unnest(['month', 'year', 'overall']) AS aggregation_category,
        unnest([strftime(date, '%Y-%m'), year(date)::VARCHAR, 'overall']) AS aggregation_value
    FROM facts
),
totals AS (
    SELECT sheet_id, aggregation_category, aggregation_value,
        [count(*), sum(duration)::BIGINT, count(DISTINCT date_trunc('month', date))] AS measures
    FROM periods LEFT JOIN class_catalog c ON c.id = class_id
    WHERE catalog = 'class' GROUP BY ALL
),
metrics AS (
    SELECT 'class_attendance_metrics' AS mart, sheet_id, NULL::VARCHAR AS skill,
        unnest(['num_classes_attended', 'num_class_minutes', 'num_months_trained']) AS metric_name,
        aggregation_category, aggregation_value, unnest(measures) AS metric_value
    FROM totals
    UNION ALL
    SELECT p.catalog || '_metrics', sheet_id, e.name, 'num_times_practiced',
        aggregation_category, aggregation_value, count(*)
    FROM periods p LEFT JOIN catalog_entries e ON e.catalog = p.catalog AND e.id = item_id
    WHERE p.catalog <> 'class' GROUP BY ALL
)
SELECT * FROM metrics
WHERE aggregation_category <> 'month'
    OR metric_name IN ('num_classes_attended', 'num_class_minutes')
