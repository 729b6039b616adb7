-- uses: attendance_in_views
SELECT location, dashboard_view, sheet_id, count(*) AS num_classes,
    sum(duration)::BIGINT AS minutes,
    rank() OVER (board ORDER BY sum(duration) DESC)::INT AS rank,
    count(*) OVER board AS num_sheets
FROM attendance_in_views WHERE location IS NOT NULL
GROUP BY location, dashboard_view, sheet_id
WINDOW board AS (PARTITION BY location, dashboard_view)
QUALIFY rank < 10
