-- uses: skills_in_views
SELECT location, skill_type, dashboard_view, skill, count(*) AS num_times_practiced,
    rank() OVER (PARTITION BY location, skill_type, dashboard_view ORDER BY count(*) DESC)::INT
        AS rank
FROM skills_in_views JOIN class_catalog c ON c.id = class_id
GROUP BY location, skill_type, dashboard_view, skill
QUALIFY rank < 10
