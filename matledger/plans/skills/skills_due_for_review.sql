-- uses: skills_joined
WITH regular AS (
    SELECT sheet_id, skill_type, skill, count(DISTINCT date) AS days_practiced,
        max(date) AS last_practiced
    FROM skills_joined WHERE skill IS NOT NULL GROUP BY ALL HAVING days_practiced >= 3
)
SELECT r.*, (max(date) - any_value(last_practiced))::INT AS days_since, count(*) AS classes_since
FROM regular r JOIN class_attendance a ON a.sheet_id = r.sheet_id AND date > last_practiced
GROUP BY ALL HAVING days_since > 90
