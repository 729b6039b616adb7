-- uses: skills_joined, catalog_entries
WITH firsts AS (
    SELECT catalog AS skill_type, min(id) AS skill_id FROM catalog_entries GROUP BY catalog, name
),
slots AS (
    SELECT sheet_id, date, class_id,
        list(skill ORDER BY id) FILTER (skill_type = 'position') AS p,
        list(skill ORDER BY id) FILTER (skill_type = 'move') AS m
    FROM skills_joined SEMI JOIN firsts USING (skill_type, skill_id)
    GROUP BY ALL
)
SELECT sheet_id, class_id, strftime(date, '%Y-%m-%d') AS date, c.name AS class, notes,
    p[1] AS position1, p[2] AS position2, p[3] AS position3,
    m[1] AS move1, m[2] AS move2, m[3] AS move3, m[4] AS move4,
    greatest(len(p) - 3, 0) + greatest(len(m) - 4, 0) AS num_overflow
FROM class_attendance
LEFT JOIN slots USING (sheet_id, date, class_id)
LEFT JOIN class_catalog c ON c.id = class_id
