WITH practiced AS (
    SELECT sheet_id, type AS move_type, name
    FROM moves_practiced JOIN move_catalog c ON c.id = move_id
),
types AS (SELECT type AS move_type, count(DISTINCT name) AS listed FROM move_catalog GROUP BY ALL),
grid AS (
    SELECT sheet_id, count(*) AS total, unnest((SELECT list(move_type) FROM types)) AS move_type
    FROM practiced GROUP BY sheet_id
)
SELECT sheet_id, move_type, count(name) AS num_times_practiced, count(name) / total AS share,
    count(DISTINCT name) AS num_moves, num_moves / listed AS coverage
FROM grid JOIN types USING (move_type) LEFT JOIN practiced USING (sheet_id, move_type)
GROUP BY sheet_id, move_type, total, listed
