-- uses: skills_in_views
SELECT sheet_id, skill_type, dashboard_view, skill, count(*) AS num_times_practiced
FROM skills_in_views GROUP BY ALL
