-- uses: positions_joined, moves_joined
WITH pairs AS (
    SELECT DISTINCT (sheet_id, date, class_id) AS visit, position, move
    FROM positions_joined JOIN moves_joined USING (sheet_id, date, class_id)
    WHERE position IS NOT NULL AND move IS NOT NULL
),
positions AS (SELECT position, count(DISTINCT visit) AS with_position FROM pairs GROUP BY ALL),
moves AS (SELECT move, count(DISTINCT visit) AS with_move FROM pairs GROUP BY ALL)
SELECT position, move, num_visits, num_visits / with_position AS confidence,
    confidence / (with_move / (SELECT count(DISTINCT visit) FROM pairs)) AS lift
FROM (SELECT position, move, count(*) AS num_visits FROM pairs GROUP BY ALL)
JOIN positions USING (position) JOIN moves USING (move)
