-- uses: moves_joined, positions_joined
SELECT 'move' AS skill_type, * RENAME (move_id AS skill_id, move AS skill) FROM moves_joined
UNION ALL SELECT 'position', * FROM positions_joined
