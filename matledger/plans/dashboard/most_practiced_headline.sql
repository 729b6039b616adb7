-- uses: most_practiced
SELECT *,
    '[''' || array_to_string(skills, ''', ''') || '''] '
    || if(len(skills) = 1, 'was', 'were') || ' the most practiced '
    || skill_type || if(len(skills) = 1, '', 's')
    || if(dashboard_view = 'Overall', ' overall', ' in ' || dashboard_view) AS headline
FROM (
    SELECT * EXCLUDE (skill), list(skill ORDER BY skill) AS skills FROM most_practiced GROUP BY ALL
)
