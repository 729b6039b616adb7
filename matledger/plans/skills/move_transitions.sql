-- uses: moves_joined
WITH days AS (
    SELECT DISTINCT sheet_id, move, dense_rank() OVER (PARTITION BY sheet_id ORDER BY date) AS day
    FROM moves_joined WHERE move IS NOT NULL
)
SELECT a.move AS from_move, b.move AS to_move, count(*) AS num_transitions,
    count(DISTINCT a.sheet_id) AS num_sheets,
    count(*) / sum(count(*)) OVER (PARTITION BY a.move) AS probability
FROM days a JOIN days b ON b.sheet_id = a.sheet_id AND b.day = a.day + 1
GROUP BY a.move, b.move
