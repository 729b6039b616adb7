-- uses: skills_joined
WITH ranked AS (
    SELECT skill_type, year, skill, count(*) AS num_times_practiced,
        count(*) / sum(count(*)) OVER chart AS share,
        rank() OVER (chart ORDER BY count(*) DESC)::INT AS rank
    FROM skills_joined WHERE skill IS NOT NULL
    GROUP BY skill_type, year, skill
    WINDOW chart AS (PARTITION BY skill_type, year)
)
SELECT r.*, p.rank AS previous_rank, p.rank - r.rank AS places_gained
FROM ranked r
LEFT JOIN ranked p
    ON p.skill_type = r.skill_type AND p.skill = r.skill AND p.year::INT = r.year::INT - 1
