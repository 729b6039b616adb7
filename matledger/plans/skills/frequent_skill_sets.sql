-- uses: skills_joined
WITH RECURSIVE items AS (
    SELECT DISTINCT (sheet_id, date, class_id) AS visit, skill_type || ':' || skill AS item
    FROM skills_joined WHERE skill IS NOT NULL
),
total AS (SELECT count(DISTINCT visit) FROM items),
found AS (
    SELECT visit, [item] AS skills FROM items
    UNION ALL
    SELECT visit, skills || [item]
    FROM found JOIN items USING (visit)
    WHERE item > skills[-1]
    QUALIFY count(*) OVER (PARTITION BY skills, item) * 500 >= greatest(1000, (FROM total))
)
SELECT skills, len(skills)::INT AS num_skills, count(*) AS num_visits,
    count(*) / (FROM total) AS support
FROM found WHERE len(skills) > 1 GROUP BY skills
