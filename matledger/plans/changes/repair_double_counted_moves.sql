-- uses: moves_joined
WITH per_id AS (
    SELECT sheet_id, date, class_id, year, move, move_id, count(*) AS n
    FROM moves_joined GROUP BY ALL
),
per_name AS (
    SELECT move, year, sum(n) AS stored, if(move IS NULL, sum(n), max(n)) AS mentions
    FROM per_id GROUP BY sheet_id, date, class_id, year, move
)
SELECT move, year, sum(stored)::BIGINT AS stored_count, sum(mentions)::BIGINT AS repaired_count
FROM per_name GROUP BY ALL
